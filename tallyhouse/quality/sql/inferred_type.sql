-- An aggregate: the narrowest type that fits every value of the column "cell".
CASE count(cell)
  WHEN 0 THEN 'string'
  WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS INTEGER)) THEN 'int'
  WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
  WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
  WHEN count(try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE)) THEN 'date'
  ELSE 'string'
END
