SELECT * FROM customer_profile ORDER BY cod_cliente LIMIT 5
