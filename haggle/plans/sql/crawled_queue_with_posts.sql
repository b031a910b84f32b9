-- Every discovered link with the post of its listing, if that could be read.
SELECT num, site_name, keyword, title, content, price, upload_date, upload_date::DATE AS upload_day,
    location, status, img_url
FROM {{discover_listings}}
LEFT JOIN (FROM {{latest_snapshots}} WHERE verdict = 'ok') USING (num)
