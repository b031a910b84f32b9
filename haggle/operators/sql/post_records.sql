SELECT id, title, content, price, upload_date, location, status, img_url
FROM url_queue JOIN {{latest_snapshots}} USING (num)
WHERE verdict = 'ok'
