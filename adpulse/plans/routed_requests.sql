-- Valid requests routed by end date (coded rule) and by span (documented rule).
SELECT *,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN e IS NULL OR today - e <= 30 THEN 'hot' ELSE 'cold' END AS tier_end_date,
       CASE WHEN error IS NOT NULL THEN NULL
            WHEN (e IS NULL OR today - e <= 30) AND s IS NOT NULL AND today - s <= 30 THEN 'hot'
            ELSE 'cold' END AS tier_span
FROM ({{parsed_requests}}) r
