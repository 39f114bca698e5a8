-- Sale ids are open.
WITH {built_tables}
SELECT model_id, customer_id, color_id, brand_name, origin_country, model_name, gasoline_consumption,
       color_name, first_name, last_name, phone, price, discount, sale_date FROM sales
