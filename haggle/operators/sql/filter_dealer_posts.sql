SELECT source, title, context, price, upload_date, location, status, img_url
FROM {{judged_feed_rows}} WHERE NOT regexp_matches(context, '업체|매입|최저가|최고가')
