-- uses: fact_sales
SELECT * FROM fact_sales WHERE fechaventa >= '2021-11-15 12:00:00' AND fechaventa < '2022-01-15 12:00:00'
