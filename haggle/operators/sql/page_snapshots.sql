WITH fetched AS {{product_page_values}}
SELECT url, fetched_at, num, verdict, title, content, price, upload_date, location, status, img_url
FROM fetched WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT url, fetched_at, num, verdict FROM fetched WHERE verdict <> 'ok'
