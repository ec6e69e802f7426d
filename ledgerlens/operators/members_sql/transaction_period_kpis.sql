WITH p AS (
  SELECT j.credit_union, a.member_number, j.total_amount AS amt, abs(j.total_amount) AS aa, j.date_actual AS d
  FROM ${journal} j
  JOIN account a ON a.credit_union = j.credit_union AND a.account_id = j.account_id
  WHERE a.member_number IS NOT NULL
), g AS (
  SELECT credit_union, member_number,
    count(*) AS count_all, coalesce(sum(aa), 0) AS abs_sum_all,
    count(*) FILTER (WHERE amt < 0) AS debit_count_all, coalesce(sum(aa) FILTER (WHERE amt < 0), 0) AS debit_sum_all,
    count(*) FILTER (WHERE amt > 0) AS credit_count_all, coalesce(sum(amt) FILTER (WHERE amt > 0), 0) AS credit_sum_all,
    count(*) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE) AS count_mtd,
    coalesce(sum(aa) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE), 0) AS abs_sum_mtd,
    count(*) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE AND amt < 0) AS debit_count_mtd,
    coalesce(sum(aa) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE AND amt < 0), 0) AS debit_sum_mtd,
    count(*) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE AND amt > 0) AS credit_count_mtd,
    coalesce(sum(amt) FILTER (WHERE d >= date_trunc('month', ${as_of})::DATE AND amt > 0), 0) AS credit_sum_mtd,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE) AS count_30d,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE), 0) AS abs_sum_30d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE AND amt < 0) AS debit_count_30d,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE AND amt < 0), 0) AS debit_sum_30d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE AND amt > 0) AS credit_count_30d,
    coalesce(sum(amt) FILTER (WHERE d >= (${as_of} - INTERVAL 30 DAY)::DATE AND amt > 0), 0) AS credit_sum_30d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE) AS count_90d,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE), 0) AS abs_sum_90d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE AND amt < 0) AS debit_count_90d,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE AND amt < 0), 0) AS debit_sum_90d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE AND amt > 0) AS credit_count_90d,
    coalesce(sum(amt) FILTER (WHERE d >= (${as_of} - INTERVAL 90 DAY)::DATE AND amt > 0), 0) AS credit_sum_90d,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE) AS count_12m,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE), 0) AS abs_sum_12m,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE AND amt < 0) AS debit_count_12m,
    coalesce(sum(aa) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE AND amt < 0), 0) AS debit_sum_12m,
    count(*) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE AND amt > 0) AS credit_count_12m,
    coalesce(sum(amt) FILTER (WHERE d >= (${as_of} - INTERVAL 12 MONTH)::DATE AND amt > 0), 0) AS credit_sum_12m
  FROM p GROUP BY credit_union, member_number
)
SELECT credit_union, member_number,
  count_all::BIGINT AS count_all, abs_sum_all::DECIMAL(25, 2) AS abs_sum_all,
  debit_count_all::BIGINT AS debit_count_all, credit_sum_all::DECIMAL(25, 2) AS credit_sum_all,
  count_30d::BIGINT AS count_30d, abs_sum_30d::DECIMAL(25, 2) AS abs_sum_30d,
  CASE WHEN count_30d > 0 THEN (((2 * CAST(abs_sum_30d * 100 AS HUGEINT)) * 10000 + count_30d) // (2 * count_30d))::DECIMAL(38, 0) / 1000000 END::DECIMAL(18, 6) AS abs_mean_30d,
  CASE WHEN count_all > 0 THEN (((2 * CAST(abs_sum_all * 100 AS HUGEINT)) * 10000 + count_all) // (2 * count_all))::DECIMAL(38, 0) / 1000000 END::DECIMAL(18, 6) AS abs_mean_all,
  debit_sum_all::DECIMAL(25, 2) AS debit_sum_all, credit_count_all::BIGINT AS credit_count_all,
  count_mtd::BIGINT AS count_mtd, abs_sum_mtd::DECIMAL(25, 2) AS abs_sum_mtd,
  CASE WHEN count_mtd > 0 THEN (((2 * CAST(abs_sum_mtd * 100 AS HUGEINT)) * 10000 + count_mtd) // (2 * count_mtd))::DECIMAL(38, 0) / 1000000 END::DECIMAL(18, 6) AS abs_mean_mtd,
  debit_count_mtd::BIGINT AS debit_count_mtd, debit_sum_mtd::DECIMAL(25, 2) AS debit_sum_mtd,
  credit_count_mtd::BIGINT AS credit_count_mtd, credit_sum_mtd::DECIMAL(25, 2) AS credit_sum_mtd,
  debit_count_30d::BIGINT AS debit_count_30d, debit_sum_30d::DECIMAL(25, 2) AS debit_sum_30d,
  credit_count_30d::BIGINT AS credit_count_30d, credit_sum_30d::DECIMAL(25, 2) AS credit_sum_30d,
  count_90d::BIGINT AS count_90d, abs_sum_90d::DECIMAL(25, 2) AS abs_sum_90d,
  CASE WHEN count_90d > 0 THEN (((2 * CAST(abs_sum_90d * 100 AS HUGEINT)) * 10000 + count_90d) // (2 * count_90d))::DECIMAL(38, 0) / 1000000 END::DECIMAL(18, 6) AS abs_mean_90d,
  debit_count_90d::BIGINT AS debit_count_90d, debit_sum_90d::DECIMAL(25, 2) AS debit_sum_90d,
  credit_count_90d::BIGINT AS credit_count_90d, credit_sum_90d::DECIMAL(25, 2) AS credit_sum_90d,
  count_12m::BIGINT AS count_12m, abs_sum_12m::DECIMAL(25, 2) AS abs_sum_12m,
  CASE WHEN count_12m > 0 THEN (((2 * CAST(abs_sum_12m * 100 AS HUGEINT)) * 10000 + count_12m) // (2 * count_12m))::DECIMAL(38, 0) / 1000000 END::DECIMAL(18, 6) AS abs_mean_12m,
  debit_count_12m::BIGINT AS debit_count_12m, debit_sum_12m::DECIMAL(25, 2) AS debit_sum_12m,
  credit_count_12m::BIGINT AS credit_count_12m, credit_sum_12m::DECIMAL(25, 2) AS credit_sum_12m
FROM g
