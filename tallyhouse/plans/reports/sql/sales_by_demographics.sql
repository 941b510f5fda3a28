-- uses: current_orders, person_answers
SELECT grouping(ingresoanual, educacion, genero)::INTEGER AS rolled_up,
  ingresoanual AS income, educacion AS education, genero AS gender,
  count(DISTINCT personid) AS n_persons, count(*) AS n_orders, sum(subtotal) AS revenue
FROM current_orders JOIN raw_customer USING (customerid) JOIN person_answers ON businessentityid = personid
GROUP BY CUBE (ingresoanual, educacion, genero)
