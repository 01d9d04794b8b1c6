"""SQL fragments shared by the statements of what the jobs return."""

# Each (subscription, touched month) of subscriptions whose user exists,
# with the user's university and program year.
TOUCHES_CTE = """
touches AS (
  SELECT s.id AS subscription_id, s.user_id, u.university_id, u.program_year,
         s.term_start, s.term_end, s.transaction_type,
         CAST(unnest(generate_series(date_trunc('month', s.term_start),
                                     date_trunc('month', s.term_end),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM subscriptions s JOIN users u ON s.user_id = u.id
)"""

# The four-key monthly rollup over TOUCHES_CTE.
ROLLUP_CTE = TOUCHES_CTE + """,
rollup AS (
  SELECT university_id, program_year, transaction_type, month, COUNT(*) AS subs
  FROM touches GROUP BY ALL
)"""

# Each (subscription, touched month) of every subscription, with no join.
DIRECT_TOUCHES_CTE = """
direct AS (
  SELECT s.id, s.user_id,
         CAST(unnest(generate_series(date_trunc('month', s.term_start),
                                     date_trunc('month', s.term_end),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM subscriptions s
)"""
