SELECT * REPLACE (
  sales_rank::INTEGER AS sales_rank,
  sales_dense_rank::INTEGER AS sales_dense_rank,
  sales_row_number::INTEGER AS sales_row_number
)
FROM {{record_ranks_per_year}}
WHERE sales_rank <= 10
ORDER BY year, sales_row_number
