SELECT num, 'MarketSite' AS site_name, keyword FROM {{union_url_batches}}
