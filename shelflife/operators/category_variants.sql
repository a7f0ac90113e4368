-- Category spellings that differ from another only by case or surrounding spaces.
WITH s AS (
  SELECT lower(trim(category)) AS category_key, category, count(*) AS products
  FROM product_types WHERE category IS NOT NULL GROUP BY 1, 2
), g AS (SELECT category_key, count(*) AS spellings FROM s GROUP BY 1 HAVING count(*) > 1)
SELECT s.category_key, s.category, s.products, g.spellings FROM s JOIN g USING (category_key)
