SELECT num, fetched_at, id, title, content, price, upload_date, location, status, img_url
FROM {{good_snapshots}} JOIN (SELECT num, min(id) AS id FROM url_queue GROUP BY num) USING (num)
