SELECT s.sale_id, s.sale_date, s.price, s.discount, m.model_name, m.gasoline_consumption,
       b.brand_name, b.origin_country, c.color_name, cu.first_name, cu.last_name, cu.phone
FROM sale_facts s
LEFT JOIN model_dim m ON s.model_id = m.model_id
LEFT JOIN brand_dim b ON m.brand_id = b.brand_id
LEFT JOIN color_dim c ON s.color_id = c.color_id
LEFT JOIN customer_dim cu ON s.customer_id = cu.customer_id
