-- The event types that show a product, most trusted first.
SELECT * FROM (VALUES
    (1, 'view_product_detail'), (2, 'select_product_option'), (3, 'select_product_option_quality'),
    (4, 'add_to_cart_action'), (5, 'product_detail_recommendation_visible'),
    (6, 'product_detail_recommendation_noticed'), (7, 'product_view_all_recommend_clicked')
) AS types(trust, source_event)
