-- Adds all attributes to a relation listings(title, context, ...), which the enclosing statement defines.
-- DuckDB has no lookahead, so each mention of a phone is captured with what follows it.
WITH mentioned AS (
    SELECT *,
        list_transform(
            regexp_extract_all(
                replace(replace(replace(replace(replace(lower(title),
                    '아이폰', 'iphone'), '프로', 'pro'), '플러스', 'plus'), '맥스', 'max'), '미니', 'mini'),
                'iphone[\s\v\x85\pZ]?(1[34]([\s\v\x85\pZ]?(pro([\s\v\x85\pZ]?max)?|plus|mini))?)', 1),
            lambda mention: regexp_replace(mention, '\W', '', 'g')) AS mentions,
        nullif(regexp_extract(title, '(^|\P{Nd})(64|128|256|512|1)(\P{Nd}|$)', 2), '') AS title_size,
        nullif(regexp_extract(context, '(^|\P{Nd})(64|128|256|512|1)(\P{Nd}|$)', 2), '') AS body_size,
        coalesce(contains(context, '미개봉'), false) AS sealed,
        coalesce(contains(context, '부품용'), false) AS for_parts,
        coalesce(regexp_matches(context, '(케어|캐어|애케|애캐|애케플|애캐플).{0,15}(포함|까지|있|적용)'), false) AS care_plan,
        list_filter([
            CASE WHEN regexp_matches(context, '기스.{0,10}(있|존재|정도)') THEN '기스' END,
            CASE WHEN regexp_matches(context, '깨짐.{0,10}(있|존재|정도)') THEN '깨짐' END,
            CASE WHEN regexp_matches(context, '잔상.{0,10}(있|존재|정도)') THEN '잔상' END,
            CASE WHEN regexp_matches(context, '흠집.{0,10}(있|존재|정도)') THEN '흠집' END,
            CASE WHEN regexp_matches(context, '파손.{0,10}(있|존재|정도)') THEN '파손' END,
            CASE WHEN regexp_matches(context, '찍힘.{0,10}(있|존재|정도)') THEN '찍힘' END
        ], lambda tag: tag IS NOT NULL) AS defects,
        coalesce(
            nullif(regexp_extract(context, '.*배터리.{0,7}(\p{Nd}{2,3}).{0,3}[\s\v\x85\pZ]*(프로|%|퍼)', 1), ''),
            nullif(regexp_extract(context, '.*배터리.{0,7}(\p{Nd}{2,3})', 1), '')) AS reading
    FROM listings
), named AS (
    SELECT *,
        CASE WHEN list_has_any(mentions, ['14', '14mini']) THEN 'iPhone14'
             WHEN list_contains(mentions, '14plus') THEN 'iPhone14Plus'
             WHEN list_contains(mentions, '14pro') THEN 'iPhone14Pro'
             WHEN list_contains(mentions, '14promax') THEN 'iPhone14ProMax' END AS model_14,
        CASE WHEN list_contains(mentions, '13mini') THEN 'iPhone13Mini'
             WHEN list_contains(mentions, '13') THEN 'iPhone13'
             WHEN list_contains(mentions, '13pro') THEN 'iPhone13Pro'
             WHEN list_contains(mentions, '13promax') THEN 'iPhone13ProMax' END AS model_13,
        if(coalesce(title_size, body_size) = '1', 1024, coalesce(title_size, body_size)::INT) AS storage_gb,
        if(sealed, ['미개봉'], defects || if(for_parts, ['부품용'], []))
            || if(care_plan, ['애플케어플러스'], []) AS condition_tags
    FROM mentioned
), tagged AS (
    SELECT *, if(storage_gb IS NULL, [], [storage_gb || 'GB']) || condition_tags AS tags FROM named
)
SELECT *,
    coalesce(model_14, model_13) AS model,
    if(len(tags) = 0, '[]', '[''' || array_to_string(tags, ''', ''') || ''']') AS feature_list,
    CASE WHEN sealed THEN 'sealed' WHEN for_parts THEN 'parts' WHEN len(defects) > 0 THEN 'flawed'
         ELSE 'plain' END AS grade,
    CASE WHEN sealed OR reading = '00' THEN 100
         ELSE coalesce(translate(reading, '０１２３４５６７８９', '0123456789')::INT, -1) END AS battery
FROM tagged
