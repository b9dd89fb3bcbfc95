-- The figures of the national documents.
SELECT book_id, country, url AS logoUrl,
       CASE category WHEN 'fossil' THEN 'territorialFossilEmissions' WHEN 'biogenic' THEN 'biogenicEmissions'
                     WHEN 'consumption' THEN 'consumptionAbroadEmissions'
                     WHEN 'export_of_oil_products' THEN 'exportOfOilProductsEmissions'
                     WHEN 'e_commerce' THEN 'eCommerceEmissions' END AS series_name,
       year, $nearest_integer{tonnes * 100} / 100 AS tonnes
FROM national_category_series LEFT JOIN resolve_emblem ON term = country
