-- Default report dates: newest sales date (else 2027-01-10) and newest snapshot date.
SELECT COALESCE((SELECT MAX(sale_date) FROM fact_sales), DATE '2027-01-10') AS latest_sale_date,
       (SELECT MAX(stock_date) FROM fact_stock) AS latest_stock_date
