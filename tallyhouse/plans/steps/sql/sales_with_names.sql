-- uses: wide_sales
SELECT ventaid, fechaventa, montototal, cliente.nombrecompleto AS cliente, distribuidor.distribuidor AS distribuidor,
  territorio.territorio AS territorio, vendedor.nombrecompleto AS vendedor
FROM wide_sales
