"""Shared fragments of the expected-result SQL (DuckDB dialect) used in tests.

The expected-result SQL states, independently of the Spark code, what each job
returns; tests run it with DuckDB over the same Parquet tables.
"""

# Spark lower-cases the dotted capital I to "i" plus a combining dot;
# DuckDB drops the dot, so the expected-result SQL spells the Spark rule out.
_DOTTED_I = "'İ', 'i̇'"


def clean_sql(col: str) -> str:
    """SQL for the cleaned description of ``col``."""
    return (
        f"trim(regexp_replace(lower(replace(coalesce({col}, ''), {_DOTTED_I})), '[^a-z]+', ' ', 'g'))"
    )


def amount_sql(col: str = "amount") -> str:
    """SQL for an amount with NaN as null."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def units_sql(col: str = "amount_v") -> str:
    return f"CAST(round({col} * 10000) AS BIGINT)"


def money_sql(unit_sum: str) -> str:
    """A sum of ten-thousandths as a double, 0 when null."""
    return f"(CAST(coalesce({unit_sum}, 0) AS DOUBLE) / CAST(10000 AS DOUBLE))"


def mean_sql(unit_sum: str, n: str) -> str:
    return (
        f"(CASE WHEN {n} > 0 THEN (CAST({unit_sum} AS DOUBLE) / CAST(10000 AS DOUBLE)) / CAST({n} AS DOUBLE) END)"
    )


def word_sql(clean: str, word: str) -> str:
    return f"(position(' {word} ' IN ' ' || {clean} || ' ') > 0)"


LEDGER_CTE = f"""tx AS (
  SELECT *, {amount_sql()} AS amount_v, {clean_sql('description')} AS clean_desc
  FROM bank_transactions
)"""

KEYWORDS = ("rent", "netflix", "tesco", "payroll", "bonus")


def features_sql(include_text: bool) -> str:
    """SQL of the per-customer feature aggregate (as CTE body)."""
    flags = ",\n    ".join(
        f"CAST(max(CAST({word_sql('clean_desc', w)} AS INT)) AS INT) AS kw_{w}" for w in KEYWORDS
    )
    text = "string_agg(clean_desc, ' ' ORDER BY ingest_seq) AS all_desc," if include_text else ""
    return f"""SELECT customer_id,
    count(transaction_id) AS txn_count,
    sum(CASE WHEN amount_v < 0 THEN {units_sql()} END) AS dc,
    sum(CASE WHEN amount_v > 0 THEN {units_sql()} END) AS cc,
    sum({units_sql()}) AS sc,
    count(amount_v) AS n,
    sum(abs({units_sql()})) AS ac,
    {text}
    {flags}
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def feature_columns_sql(include_text: bool) -> str:
    text = "all_desc," if include_text else ""
    return f"""customer_id, txn_count,
    {money_sql('dc')} AS total_debit, {money_sql('cc')} AS total_credit,
    {mean_sql('sc', 'n')} AS avg_amount, {text}
    kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus,
    {mean_sql('ac', 'n')} AS avg_transaction_value,
    CAST(kw_payroll > 0 AS INT) AS salary_stability,
    {money_sql('cc')} - {money_sql('dc')} AS net_cashflow"""


def weights_sql(version: str) -> str:
    """SQL of one row with the weights w0..w9 of a model version."""
    ws = ", ".join(
        f"(SELECT weight FROM model_weights WHERE model_version = '{version}' AND position = {i}) AS w{i}"
        for i in range(10)
    )
    return f"SELECT {ws}"


def probability_sql(inputs: list[str], w: str = "w") -> str:
    """SQL of the logistic probability of inputs with weights from ``w``."""
    z = f"{w}.w0"
    for i, x in enumerate(inputs, start=1):
        z = f"({z} + {w}.w{i} * CAST({x} AS DOUBLE))"
    return f"(1.0 / (1.0 + exp(-{z})))"


# Customer features without text as CTEs named tx, f0 and f.
STORE_CTE = f"""{LEDGER_CTE}, f0 AS ({features_sql(False)}), f AS (SELECT {feature_columns_sql(False)} FROM f0)"""
