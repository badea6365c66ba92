WITH balances AS (
  SELECT
    item_code, year, month,
    sum(sum(net_retail_sales)) OVER (PARTITION BY item_code ORDER BY year, month) AS balance
  FROM {{cleaned_records}}
  GROUP BY item_code, year, month
)
SELECT
  item_code,
  count(*) AS periods,
  last(balance ORDER BY year, month)::DOUBLE AS final_balance,
  max(balance)::DOUBLE AS max_balance,
  min(balance)::DOUBLE AS min_balance,
  first(year ORDER BY balance, year, month) AS min_year,
  first(month ORDER BY balance, year, month) AS min_month
FROM balances
GROUP BY item_code
