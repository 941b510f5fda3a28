SELECT productid AS productoid, product.name AS producto, productnumber AS codigoproducto,
  finishedgoodsflag AS flagproductoterminado, color, standardcost AS costoestandar, listprice AS preciolista,
  subcategory.name AS subcategoria, category.name AS categoria, model.name AS modelo
FROM raw_product product
LEFT JOIN raw_lookup subcategory
  ON subcategory.source_table = 'ProductSubcategory' AND subcategory.productsubcategoryid = product.productsubcategoryid
LEFT JOIN raw_lookup category
  ON category.source_table = 'ProductCategory' AND category.productcategoryid = subcategory.productcategoryid
LEFT JOIN raw_lookup model ON model.source_table = 'ProductModel' AND model.productmodelid = product.productmodelid
WHERE finishedgoodsflag
