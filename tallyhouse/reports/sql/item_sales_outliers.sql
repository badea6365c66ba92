-- Amounts are in units of 1e-8, which keeps both medians whole numbers.
WITH months AS (
  SELECT item_code, year, month, (sum(total_sales) * 100000000)::HUGEINT AS sold
  FROM {{cleaned_records}}
  GROUP BY ALL
),
medians AS (
  SELECT item_code, (sums[(len(sums) + 1) // 2] + sums[len(sums) // 2 + 1]) // 2 AS middle
  FROM (SELECT item_code, list(sold ORDER BY sold) AS sums FROM months GROUP BY ALL)
  WHERE len(sums) >= 12
),
spreads AS (
  SELECT item_code, middle, (gaps[(len(gaps) + 1) // 2] + gaps[len(gaps) // 2 + 1]) // 2 AS spread
  FROM (
    SELECT item_code, middle, list(abs(sold - middle) ORDER BY abs(sold - middle)) AS gaps
    FROM months JOIN medians USING (item_code)
    GROUP BY item_code, middle
  )
)
SELECT
  item_code, year, month,
  sold / 1e8 AS monthly_sales,
  middle / 1e8 AS median_sales,
  spread / 1e8 AS median_deviation,
  (sold - middle) / spread AS score
FROM months JOIN spreads USING (item_code)
WHERE spread > 0 AND abs(sold - middle) > 10 * spread
