"""DuckDB statements that state what the jobs return, over views named after the tables.

They restate the business rules in plain SQL, independently of the Spark plans, and serve
as the tests' second opinion on small data.  The reference date is 2025-06-30.
"""

from __future__ import annotations

AS_OF = "DATE '2025-06-30'"

MEMBER_COLUMNS = "member_id, first_name, last_name, birth_date, gender, member_type, street, postcode, city"
PAYMENT_COLUMNS = "member_id, amount, period, paid_date"


def parsed(col: str) -> str:
    """A d.M.yyyy text as a date, null unless it is a real date from 1677-09-22."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}') "
        f"AND try_strptime({col}, '%d.%m.%Y')::DATE >= DATE '1677-09-22' "
        f"THEN try_strptime({col}, '%d.%m.%Y')::DATE END)"
    )


def title_first(ch: str) -> str:
    """Title case of one character: upper case, except letters whose title form differs
    (the Latin digraphs and sharp s)."""
    return (
        f"(CASE upper({ch}) WHEN 'Ǆ' THEN 'ǅ' WHEN 'Ǉ' THEN 'ǈ' WHEN 'Ǌ' THEN 'ǋ' WHEN 'Ǳ' THEN 'ǲ' "
        f"ELSE CASE WHEN {ch} = 'ß' THEN 'Ss' ELSE upper({ch}) END END)"
    )


def lower_full(text: str) -> str:
    """Lower case with the context rule for Greek sigma: final form at the end of a word."""
    return f"regexp_replace(lower({text}), '(\\pL)σ($|\\PL)', '\\1ς\\2', 'g')"


def cleaned(col: str) -> str:
    """Spaces deleted, first character title case, the rest lower case."""
    squeezed = f"replace({col}, ' ', '')"
    return f"({title_first(f'left({squeezed}, 1)')} || {lower_full(f'substr({squeezed}, 2)')})"


def age(date_col: str) -> str:
    return f"coalesce(floor(date_diff('day', {date_col}, {AS_OF}) / 365)::INTEGER, -1)"


def band_min(label: str) -> str:
    lab = f"replace({label}, ' ', '')"
    return (
        f"(CASE WHEN {lab} LIKE '%-%' THEN CAST(regexp_extract({lab}, '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) "
        f"ELSE CAST(regexp_extract({lab}, '([0-9]+)', 1) AS INTEGER) + 1 END)"
    )


def band_max(label: str) -> str:
    lab = f"replace({label}, ' ', '')"
    return f"(CASE WHEN {lab} LIKE '%-%' THEN CAST(regexp_extract({lab}, '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) END)"


def band_valid(label: str) -> str:
    lab = f"replace({label}, ' ', '')"
    return (
        f"coalesce(CASE WHEN {lab} LIKE '%-%' THEN regexp_full_match({lab}, '[0-9]+-[0-9]+') "
        f"ELSE {lab} LIKE '%+%' AND regexp_matches({lab}, '[0-9]') END, false)"
    )


def pipeline(payment_key: str = "member_id", as_of: str = AS_OF) -> str:
    """CTEs of the whole reconciliation, ending in ``result``."""
    return _pipeline(payment_key).replace(AS_OF, as_of)


def _pipeline(payment_key: str = "member_id") -> str:
    pkey_join = " AND ".join(f"p.{k} IS NOT DISTINCT FROM c.{k}" for k in payment_key.split(","))
    return f"""
mcount AS (SELECT member_id, count(*) AS n FROM members GROUP BY member_id),
mkept AS (SELECT m.* FROM members m JOIN mcount c ON m.member_id IS NOT DISTINCT FROM c.member_id WHERE c.n = 1),
mdup AS (SELECT m.* FROM members m JOIN mcount c ON m.member_id IS NOT DISTINCT FROM c.member_id WHERE c.n > 1),
mparsed AS (SELECT member_id, first_name, last_name, {parsed('birth_date')} AS birth_date, gender, member_type, street, postcode, city FROM mkept),
mbad AS (SELECT * FROM mparsed WHERE NOT coalesce(birth_date <= {AS_OF}, false)),
mclean AS (
  SELECT coalesce(member_id, -1) AS member_id, {cleaned('first_name')} AS first_name, {cleaned('last_name')} AS last_name,
         birth_date, {cleaned('gender')} AS gender, {cleaned('member_type')} AS member_type, {cleaned('street')} AS street,
         coalesce(postcode, -1) AS postcode, {cleaned('city')} AS city
  FROM mparsed WHERE coalesce(birth_date <= {AS_OF}, false)),
pdup AS (SELECT p.* FROM payments p WHERE EXISTS (SELECT 1 FROM mcount c WHERE c.n > 1 AND p.member_id IS NOT DISTINCT FROM c.member_id)),
pcount AS (SELECT {payment_key}, count(*) AS n FROM payments GROUP BY {payment_key}),
pclean AS (
  SELECT coalesce(p.member_id, -1) AS member_id, coalesce(p.amount, -1) AS amount, coalesce(p.period, -1) AS period,
         {cleaned('p.paid_date')} AS paid_date
  FROM payments p JOIN pcount c ON {pkey_join} WHERE c.n = 1),
fclean AS (
  SELECT {cleaned('member_type')} AS member_type, coalesce(period, -1) AS period, coalesce(fee, -1) AS fee,
         {cleaned('age_band')} AS age_band, {band_min('age_band')} AS min_age, {band_max('age_band')} AS max_age
  FROM fees),
enriched AS (
  SELECT p.*, m.first_name, m.last_name, m.birth_date, m.gender, m.member_type AS recorded_type, m.street, m.postcode, m.city,
         {age('m.birth_date')} AS age
  FROM pclean p LEFT JOIN mclean m ON p.member_id = m.member_id),
matched AS (
  SELECT e.*, f.member_type AS expected_type, f.fee, f.age_band, f.min_age, f.max_age
  FROM enriched e JOIN fclean f ON e.period = f.period AND f.min_age <= e.age AND (f.max_age IS NULL OR e.age <= f.max_age)),
result AS (
  SELECT paid_date, period, member_id, birth_date, age, age_band, first_name, last_name, gender, street, postcode, city,
         recorded_type, expected_type, coalesce(recorded_type <> expected_type, true) AS wrong_type,
         fee, amount, coalesce(amount <> fee, true) AS wrong_amount, CAST(fee - amount AS DECIMAL(12,2)) AS fee_minus_paid,
         min_age, max_age
  FROM matched)
"""


PIPELINE = _pipeline()
PIPELINE_BY_PERIOD = _pipeline("member_id, period")
RESULT_COLUMNS = (
    "paid_date, period, member_id, birth_date, age, age_band, first_name, last_name, gender, street, postcode, city, "
    "recorded_type, expected_type, wrong_type, fee, amount, wrong_amount, fee_minus_paid"
)

PARSE_DATE_SQL = f"SELECT member_id, birth_date, {parsed('birth_date')} AS parsed_date FROM members"
FILL_MISSING_SQL = (
    "SELECT coalesce(member_id, -1) AS member_id, coalesce(amount, -1) AS amount, "
    "coalesce(period, -1) AS period, paid_date FROM payments"
)
NORMALIZE_TEXT_SQL = (
    f"SELECT member_id, {cleaned('first_name')} AS first_name, {cleaned('last_name')} AS last_name, "
    f"{cleaned('birth_date')} AS birth_date, {cleaned('gender')} AS gender, {cleaned('member_type')} AS member_type, "
    f"{cleaned('street')} AS street, postcode, {cleaned('city')} AS city FROM members"
)
STANDARDIZE_TABLE_SQL = (
    f"SELECT coalesce(member_id, -1) AS Member_id, {cleaned('first_name')} AS First_name, {cleaned('last_name')} AS Last_name, "
    f"{cleaned('birth_date')} AS Birth_date, {cleaned('gender')} AS Gender, {cleaned('member_type')} AS Member_type, "
    f"{cleaned('street')} AS Street, coalesce(postcode, -1) AS Postcode, {cleaned('city')} AS City FROM members"
)
MEMBER_AGE_SQL = f"SELECT member_id, birth_date, {age(parsed('birth_date'))} AS age FROM members"
PARSE_AGE_BAND_SQL = (
    f"SELECT member_type, period, age_band, {band_min('age_band')} AS min_age, {band_max('age_band')} AS max_age FROM fees"
)
INVALID_AGE_BANDS_SQL = f"SELECT member_type, period, fee, age_band FROM fees WHERE NOT {band_valid('age_band')}"
CLEAN_MEMBERS_SQL = f"WITH {PIPELINE} SELECT {MEMBER_COLUMNS} FROM mclean"
CLEAN_PAYMENTS_SQL = f"WITH {PIPELINE} SELECT {PAYMENT_COLUMNS} FROM pclean"
CLEAN_FEES_SQL = f"WITH {PIPELINE} SELECT member_type, period, fee, age_band, min_age, max_age FROM fclean"
RENAME_COLUMNS_SQL = f"WITH {PIPELINE} SELECT member_type AS expected_type, period, fee, age_band, min_age, max_age FROM fclean"

HAS_MISSING_SQL = """
SELECT 'members' AS table_name, coalesce(bool_or(member_id IS NULL OR first_name IS NULL OR last_name IS NULL OR birth_date IS NULL
  OR gender IS NULL OR member_type IS NULL OR street IS NULL OR postcode IS NULL OR city IS NULL), false) AS has_missing FROM members
UNION ALL
SELECT 'fees', coalesce(bool_or(member_type IS NULL OR period IS NULL OR fee IS NULL OR age_band IS NULL), false) FROM fees
UNION ALL
SELECT 'payments', coalesce(bool_or(member_id IS NULL OR amount IS NULL OR period IS NULL OR paid_date IS NULL), false) FROM payments
"""


def _profile(table: str, columns: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c.strip()}' AS column_name, count(*) AS rows, count(*) - count({c.strip()}) AS missing FROM {table}"
        for c in columns.split(",")
    ]
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    [_profile("members", MEMBER_COLUMNS), _profile("fees", "member_type, period, fee, age_band"), _profile("payments", PAYMENT_COLUMNS)]
)

DROP_REPEATED_KEYS_SQL = f"WITH {PIPELINE} SELECT {MEMBER_COLUMNS} FROM mkept"
DUPLICATE_MEMBER_QUARANTINE_SQL = f"WITH {PIPELINE} SELECT {MEMBER_COLUMNS} FROM mdup"
REPEATED_KEYS_SQL = "SELECT member_id, count(*) AS rows FROM members GROUP BY member_id HAVING count(*) > 1"
REPEATED_KEY_ROWS_SQL = """
WITH c AS (SELECT member_id, period, count(*) AS n FROM payments GROUP BY member_id, period)
SELECT p.member_id, p.amount, p.period, p.paid_date FROM payments p
JOIN c ON p.member_id IS NOT DISTINCT FROM c.member_id AND p.period IS NOT DISTINCT FROM c.period WHERE c.n > 1
"""
REPEATED_PAYER_PAYMENTS_SQL = """
WITH c AS (SELECT member_id, count(*) AS n FROM payments GROUP BY member_id)
SELECT p.member_id, p.amount, p.period, p.paid_date FROM payments p JOIN c ON p.member_id IS NOT DISTINCT FROM c.member_id WHERE c.n > 1
"""
DUPLICATE_MEMBER_PAYMENTS_SQL = f"WITH {PIPELINE} SELECT {PAYMENT_COLUMNS} FROM pdup"
INVALID_BIRTH_DATE_QUARANTINE_SQL = f"WITH {PIPELINE} SELECT {MEMBER_COLUMNS} FROM mbad"
QUARANTINE_DUPLICATES_SQL = """
WITH c AS (SELECT member_id, count(*) AS n FROM payments GROUP BY member_id)
SELECT p.member_id, p.amount, p.period, p.paid_date FROM payments p JOIN c ON p.member_id IS NOT DISTINCT FROM c.member_id WHERE c.n = 1
"""
QUARANTINE_BAD_DATES_SQL = f"WITH {PIPELINE} SELECT {MEMBER_COLUMNS} FROM mparsed WHERE coalesce(birth_date <= {AS_OF}, false)"
ROWS_FOR_KEYS_SQL = f"""WITH {PIPELINE}
SELECT p.member_id, p.amount, p.period, p.paid_date FROM payments p
WHERE EXISTS (SELECT 1 FROM mbad b WHERE p.member_id IS NOT DISTINCT FROM b.member_id)"""
INVALID_DATE_ROWS_SQL = f"""
SELECT member_id, amount, period, paid_date, {parsed('paid_date')} AS parsed_date FROM payments
WHERE NOT coalesce({parsed('paid_date')} <= {AS_OF}, false)"""
VALID_DATE_ROWS_SQL = f"""
SELECT member_id, amount, period, {parsed('paid_date')} AS paid_date FROM payments
WHERE coalesce({parsed('paid_date')} <= {AS_OF}, false)"""
UNKNOWN_MEMBER_PAYMENTS_SQL = """
SELECT p.member_id, p.amount, p.period, p.paid_date FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id IS NOT DISTINCT FROM p.member_id)"""
MEMBERS_WITHOUT_PAYMENTS_SQL = f"""
SELECT {MEMBER_COLUMNS} FROM members m
WHERE NOT EXISTS (SELECT 1 FROM payments p WHERE m.member_id IS NOT DISTINCT FROM p.member_id)"""
DROP_REPEATED_ORDER_LINES_SQL = """
WITH c AS (SELECT l_orderkey, count(*) AS n FROM lineitem GROUP BY l_orderkey)
SELECT l.* FROM lineitem l JOIN c USING (l_orderkey) WHERE c.n = 1"""

ENRICH_PAYMENTS_SQL = f"""WITH {PIPELINE}
SELECT member_id, amount, period, paid_date, first_name, last_name, birth_date, gender, recorded_type, street, postcode, city
FROM enriched"""
PERIOD_FEE_CANDIDATES_SQL = f"""WITH {PIPELINE}
SELECT e.member_id, e.period, e.age, f.member_type AS expected_type, f.fee, f.age_band, f.min_age, f.max_age
FROM enriched e LEFT JOIN fclean f ON e.period = f.period"""
AGE_BAND_JOIN_SQL = f"""WITH {PIPELINE}
SELECT member_id, period, age, recorded_type, expected_type, age_band, min_age, max_age, fee, amount FROM result"""
WRONG_TYPE_FLAG_SQL = f"WITH {PIPELINE} SELECT member_id, period, recorded_type, expected_type, wrong_type FROM result"
WRONG_AMOUNT_FLAG_SQL = f"WITH {PIPELINE} SELECT member_id, period, fee, amount, wrong_amount FROM result"
FEE_DIFFERENCE_SQL = f"WITH {PIPELINE} SELECT member_id, period, fee, amount, fee_minus_paid FROM result"
RECONCILE_PAYMENTS_SQL = f"WITH {PIPELINE} SELECT {RESULT_COLUMNS} FROM result"
RECONCILE_MEMBER_PERIODS_SQL = f"WITH {PIPELINE_BY_PERIOD} SELECT {RESULT_COLUMNS} FROM result"
EXPECTED_FEES_SQL = f"""WITH {PIPELINE}
SELECT m.member_id, f.period, {age('m.birth_date')} AS age, m.member_type AS recorded_type, f.member_type AS expected_type,
       f.age_band, f.fee, coalesce(m.member_type <> f.member_type, true) AS wrong_type
FROM mclean m JOIN fclean f ON f.min_age <= {age('m.birth_date')} AND (f.max_age IS NULL OR {age('m.birth_date')} <= f.max_age)"""

PAYMENT_OUTCOMES_SQL = f"""WITH {PIPELINE},
pc AS (SELECT member_id, count(*) AS n FROM payments GROUP BY member_id),
mn AS (SELECT member_id, count(*) AS n FROM members GROUP BY member_id),
once AS (SELECT coalesce(member_id, -1) AS id, max({parsed('birth_date')}) AS birth FROM members GROUP BY member_id HAVING count(*) = 1),
valid AS (SELECT id, {age('birth')} AS age FROM once WHERE birth <= {AS_OF}),
banded AS (SELECT DISTINCT v.id, f.period FROM valid v JOIN fclean f ON f.min_age <= v.age AND (f.max_age IS NULL OR v.age <= f.max_age)),
filled AS (SELECT *, coalesce(member_id, -1) AS fid, coalesce(period, -1) AS fperiod FROM payments)
SELECT p.member_id, p.amount, p.period, p.paid_date,
  CASE WHEN pc.n = 1 AND banded.id IS NOT NULL THEN 'reconciled'
       WHEN mn.n > 1 THEN 'duplicate_member'
       WHEN pc.n > 1 THEN 'repeated_payer'
       WHEN p.fid NOT IN (SELECT id FROM once) THEN 'unknown_member'
       WHEN p.fid NOT IN (SELECT id FROM valid) THEN 'invalid_birth_date'
       WHEN p.fperiod NOT IN (SELECT period FROM fclean) THEN 'no_tariff'
       ELSE 'no_age_band' END AS outcome
FROM filled p
JOIN pc ON p.member_id IS NOT DISTINCT FROM pc.member_id
LEFT JOIN mn ON p.member_id IS NOT DISTINCT FROM mn.member_id
LEFT JOIN banded ON banded.id = p.fid AND banded.period = p.fperiod"""

OUTCOME_COUNTS_SQL = f"""
WITH o AS ({PAYMENT_OUTCOMES_SQL}),
labels(outcome) AS (VALUES ('duplicate_member'), ('repeated_payer'), ('unknown_member'), ('invalid_birth_date'),
                           ('no_tariff'), ('no_age_band'), ('reconciled'))
SELECT labels.outcome, count(o.outcome) AS payments FROM labels LEFT JOIN o ON o.outcome = labels.outcome GROUP BY labels.outcome"""

RECONCILIATION_SUMMARY_SQL = f"""WITH {PIPELINE}
SELECT period, expected_type, count(*) AS result_rows, count(*) FILTER (WHERE wrong_type) AS wrong_type_rows,
       count(*) FILTER (WHERE wrong_amount) AS wrong_amount_rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total,
       CAST(sum(fee_minus_paid) AS DECIMAL(22,2)) AS fee_minus_paid_total
FROM result GROUP BY period, expected_type"""
MEMBER_BALANCE_SQL = f"""WITH {PIPELINE_BY_PERIOD}
SELECT member_id, count(DISTINCT period) AS periods, count(*) AS result_rows, count(*) FILTER (WHERE wrong_amount) AS wrong_amount_rows,
       CAST(sum(fee_minus_paid) AS DECIMAL(22,2)) AS balance
FROM result GROUP BY member_id"""
WRONG_TYPE_MEMBERS_SQL = f"""WITH {PIPELINE}
SELECT member_id, any_value(recorded_type) AS recorded_type, list_sort(list_distinct(list(expected_type))) AS expected_types
FROM result GROUP BY member_id HAVING NOT coalesce(bool_or(recorded_type = expected_type), false)"""

PRIMARY_KEY_AUDIT_SQL = """
WITH mk AS (SELECT member_id, count(*) AS n FROM members GROUP BY member_id),
fk AS (SELECT member_type, period, count(*) AS n FROM fees GROUP BY member_type, period)
SELECT 'members' AS table_name, 'member_id' AS key_columns, sum(n) AS row_count,
       coalesce(sum(n) FILTER (WHERE member_id IS NULL), 0) AS null_key_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS repeated_key_rows FROM mk
UNION ALL
SELECT 'fees', 'member_type,period', sum(n), coalesce(sum(n) FILTER (WHERE member_type IS NULL OR period IS NULL), 0),
       count(*) FILTER (WHERE n > 1), coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM fk"""


def _relationship(name: str, parent: str, child: str, col: str) -> str:
    return f"""
SELECT '{name}' AS relationship, '{parent}' AS parent_table, '{child}' AS child_table,
  (SELECT count(*) FROM {parent} p WHERE p.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{col} = p.{col})) AS parent_unmatched,
  (SELECT count(*) FROM {child} c WHERE c.{col} IS NULL OR NOT EXISTS (SELECT 1 FROM {parent} p WHERE c.{col} = p.{col})) AS child_unmatched,
  (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {child} c WHERE EXISTS (SELECT 1 FROM {parent} p WHERE p.{col} = c.{col}) GROUP BY c.{col})) AS max_children,
  (SELECT count(*) FROM (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)) AS parent_repeats"""


RELATIONSHIP_AUDIT_SQL = "\nUNION ALL\n".join(
    [
        _relationship("members_payments", "members", "payments", "member_id"),
        _relationship("fees_members", "fees", "members", "member_type"),
        _relationship("fees_payments", "fees", "payments", "period"),
    ]
)

FEE_SCHEDULE_AUDIT_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, member_type, period, age_band, {band_min('age_band')} AS min_age,
                  {band_max('age_band')} AS max_age, {cleaned('member_type')} AS tier FROM fees),
g AS (SELECT *, coalesce(min_age > max_age, false) AS reversed FROM f)
SELECT a.member_type, a.period, a.age_band, a.min_age, a.max_age, a.reversed,
  (SELECT count(*) FROM g b WHERE b.rid <> a.rid AND b.period IS NOT DISTINCT FROM a.period AND NOT a.reversed AND NOT b.reversed
     AND a.min_age <= coalesce(b.max_age, a.min_age) AND b.min_age <= coalesce(a.max_age, b.min_age)) AS overlaps,
  (SELECT count(*) FROM g b WHERE b.rid <> a.rid AND b.period IS NOT DISTINCT FROM a.period AND b.tier IS NOT DISTINCT FROM a.tier) AS same_tier
FROM g a"""

QUARANTINE_SINK_SQL = f"""WITH {PIPELINE}
SELECT 'duplicate_members' AS dataset, (SELECT count(*) FROM mdup) AS rows
UNION ALL SELECT 'duplicate_payments', (SELECT count(*) FROM pdup)
UNION ALL SELECT 'invalid_birth_dates', (SELECT count(*) FROM mbad)"""

APPROX_DISTINCT_PAYERS_EXACT_SQL = (
    "SELECT period, count(*) AS payments, count(DISTINCT member_id) AS payers FROM payments GROUP BY period"
)

PAID_TIER_MATCH_SQL = f"""WITH {PIPELINE}
SELECT p.member_id, p.period, p.amount,
       coalesce((SELECT list_sort(list_distinct(list(f.member_type))) FROM fclean f
                 WHERE f.period = p.period AND f.fee = p.amount AND f.member_type IS NOT NULL), []) AS matched_types
FROM pclean p"""

PAID_DATE_LATENESS_SQL = f"""
SELECT period, year({parsed('paid_date')}) - period AS years_late, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount_total
FROM payments GROUP BY ALL"""

MEMBER_TYPE_CORRECTIONS_SQL = f"""WITH {PIPELINE},
latest AS (SELECT max(period) AS period FROM fclean),
m AS (SELECT member_id, {age('birth_date')} AS age, member_type AS recorded_type FROM mclean),
types AS (
  SELECT m.member_id, coalesce(list_sort(list_distinct(list(f.member_type) FILTER (WHERE f.member_type IS NOT NULL))), []) AS expected_types
  FROM m LEFT JOIN fclean f ON f.period = (SELECT period FROM latest) AND f.min_age <= m.age AND (f.max_age IS NULL OR m.age <= f.max_age)
  GROUP BY m.member_id)
SELECT m.member_id, m.age, m.recorded_type, (SELECT period FROM latest) AS period, t.expected_types,
       len(t.expected_types) > 0 AND NOT coalesce(list_contains(t.expected_types, m.recorded_type), false) AS needs_correction
FROM m JOIN types t USING (member_id)"""
