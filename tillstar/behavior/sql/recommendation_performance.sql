-- uses: distinct_events
SELECT
    viewing_product_id,
    count(*) FILTER (collection = 'product_detail_recommendation_visible') AS shown,
    count(*) FILTER (collection = 'product_detail_recommendation_noticed') AS noticed,
    count(*) FILTER (collection = 'product_view_all_recommend_clicked') AS clicked,
    noticed / nullif(shown, 0) AS notice_rate,
    clicked / nullif(shown, 0) AS click_rate
FROM distinct_events
WHERE viewing_product_id <> ''
GROUP BY viewing_product_id
HAVING shown + noticed + clicked > 0
