"""DuckDB SQL equivalents of ``queries.mining``."""

from claimlens.queries.features_sql import FINITE_CLAIMS
from claimlens.queries.loading_sql import LOADED_CLAIMS
from claimlens.queries.values_sql import FINITE_NUMBERS

_ITEM_COLUMNS = (
    "drg_item, dx_item, prc_item, payment_bucket, los_bucket, physician_item"
)
_ITEMS = f"list_sort(list_distinct([{_ITEM_COLUMNS}]))"
_REPORT_COLUMNS = """antecedents, consequents, antecedent_support, consequent_support, support,
    confidence, lift, leverage, conviction"""
_QUARTILE_EDGES = "quantile_cont(clm_pmt_amt, [0, 0.25, 0.5, 0.75, 1])"


def _baskets_sql(
    claims_query: str, edges_expr: str = f"{_QUARTILE_EDGES} OVER ()"
) -> str:
    return f"""
SELECT *, {_ITEMS} AS items
FROM (
    SELECT *,
        'DRG=' || clm_drg_cd AS drg_item,
        'DX=' || icd9_dgns_cd_1 AS dx_item,
        'PRC=' || icd9_prcdr_cd_1 AS prc_item,
        CASE
            WHEN clm_pmt_amt <= edges[2] THEN 1 WHEN clm_pmt_amt <= edges[3] THEN 2
            WHEN clm_pmt_amt <= edges[4] THEN 3 WHEN clm_pmt_amt IS NOT NULL THEN 4
        END AS quartile,
        ['pmt_low', 'pmt_med', 'pmt_high', 'pmt_very_high'][quartile] AS payment_bucket,
        CASE
            WHEN clm_utlztn_day_cnt <= 0 THEN NULL
            WHEN clm_utlztn_day_cnt <= 2 THEN 'los_1-2'
            WHEN clm_utlztn_day_cnt <= 5 THEN 'los_3-5'
            WHEN clm_utlztn_day_cnt <= 10 THEN 'los_6-10'
            WHEN clm_utlztn_day_cnt <= 1000 THEN 'los_10+'
        END AS los_bucket,
        if(attending = operating, 'SOLO_PHYSICIAN', 'PHYS_PAIR=' || attending || '_' || operating)
            AS physician_item
    FROM (
        SELECT *, {edges_expr} AS edges,
            coalesce(at_physn_npi, 'Unknown') AS attending,
            coalesce(op_physn_npi, 'Unknown') AS operating
        FROM ({claims_query})
    )
)
"""


def _itemsets_sql(baskets_query: str, min_support: float) -> str:
    return f"""
WITH baskets AS ({baskets_query})
SELECT {_ITEMS} AS items, count(*) AS freq, (SELECT count(*) FROM baskets) AS n_baskets
FROM baskets
GROUP BY CUBE ({_ITEM_COLUMNS})
HAVING len({_ITEMS}) = 6 - bit_count(grouping({_ITEM_COLUMNS})) AND len({_ITEMS}) > 0
    AND count(*) >= {min_support} * (SELECT count(*) FROM baskets)
"""


def _rules_sql(itemsets_query: str) -> str:
    return f"""
WITH itemsets AS MATERIALIZED ({itemsets_query})
SELECT whole.items, whole.freq, whole.n_baskets, a.freq AS antecedent_freq,
    a.items AS antecedent, c.items AS consequent,
    array_to_string(a.items, ', ') AS antecedents, array_to_string(c.items, ', ') AS consequents,
    a.freq / a.n_baskets AS antecedent_support, c.freq / c.n_baskets AS consequent_support,
    whole.freq / whole.n_baskets AS support, whole.freq / a.freq AS confidence,
    confidence / consequent_support AS lift,
    support - antecedent_support * consequent_support AS leverage,
    if(whole.freq = a.freq, CAST('inf' AS DOUBLE), (1 - consequent_support) / (1 - confidence))
        AS conviction
FROM itemsets AS whole
JOIN itemsets AS a ON list_has_all(whole.items, a.items) AND 2 * whole.freq >= a.freq
JOIN itemsets AS c ON c.items = [item FOR item IN whole.items IF NOT list_contains(a.items, item)]
"""


BASKETS = _baskets_sql(FINITE_CLAIMS)
_ITEMSETS = _itemsets_sql(BASKETS, 0.01)
_RULES = _rules_sql(_ITEMSETS)

ASSOCIATION_RULES = f"SELECT {_REPORT_COLUMNS} FROM ({_RULES})"

EXPORT_FILE_RULES = f"""
SELECT {_REPORT_COLUMNS} FROM ({_rules_sql(_itemsets_sql(_baskets_sql(LOADED_CLAIMS), 0.01))})
"""

CLAIM_BASKETS = f"""
SELECT row_id, array_to_string(items, ', ') AS items, CAST(len(items) AS INTEGER) AS n_items
FROM ({BASKETS})
"""

PAYMENT_STAY_BUCKETS = f"""
SELECT payment_bucket, los_bucket, edges[quartile] AS lower_edge, edges[quartile + 1] AS upper_edge,
    count(*) AS n
FROM ({BASKETS})
GROUP BY ALL
"""

BASKET_SUMMARY = f"""
SELECT (SELECT count(*) FROM labelled_claims) AS n_baskets,
    (SELECT count(DISTINCT item) FROM (SELECT unnest(items) AS item FROM ({BASKETS}))) AS n_items,
    (SELECT count(*) FROM ({_ITEMSETS}) WHERE len(items) = 1) AS n_frequent_items
"""

FREQUENT_ITEMSETS = f"""
SELECT array_to_string(items, ', ') AS items, CAST(len(items) AS INTEGER) AS n_items, freq,
    freq / n_baskets AS support
FROM ({_ITEMSETS})
"""

RANKED_RULES = f"""
SELECT row_number() OVER (ORDER BY round(lift, 9) DESC, antecedents, consequents) AS ordinal, *
FROM ({ASSOCIATION_RULES})
"""

TOP_RULES = f"""
SELECT * REPLACE (CAST(ordinal AS INTEGER) AS ordinal) FROM ({RANKED_RULES}) WHERE ordinal <= 10
"""

RULE_THRESHOLD_SWEEP = f"""
WITH loosest AS MATERIALIZED ({_itemsets_sql(BASKETS, 0.0025)})
SELECT CAST(s AS DOUBLE) AS min_support, CAST(c AS DOUBLE) AS min_confidence,
    (SELECT count(*) FROM loosest WHERE freq >= s * n_baskets) AS n_itemsets,
    count(lift) AS n_rules, max(lift) AS max_lift
FROM (
    SELECT s, unnest([0.5, 0.7, 0.9]) AS c
    FROM (SELECT unnest([0.0025, 0.005, 0.01, 0.02, 0.05]) AS s)
)
LEFT JOIN ({_rules_sql("FROM loosest")}) ON freq >= s * n_baskets AND freq >= c * antecedent_freq
GROUP BY s, c
"""

HIGH_PAYMENT_RULE_CLAIMS = f"""
SELECT row_id, count(*) OVER (PARTITION BY row_id) AS n_rules, antecedents, confidence, lift
FROM ({BASKETS}) AS basket JOIN ({_RULES}) AS rule ON list_has_all(basket.items, rule.items)
WHERE consequents = 'pmt_very_high'
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY round(confidence, 9) DESC, antecedents) = 1
"""

_MESSAGES = f"SELECT DISTINCT ON (feed_id) * REPLACE ({FINITE_NUMBERS}) FROM claim_feed"
_FEED_BASKETS = _baskets_sql(
    _MESSAGES, f"(SELECT {_QUARTILE_EDGES} FROM ({FINITE_CLAIMS}))"
)

RULES_RECHECKED_ON_FEED = f"""
WITH new_baskets AS MATERIALIZED ({_FEED_BASKETS}),
counted AS (
    SELECT *, (SELECT count(*) FROM new_baskets) AS n,
        (SELECT count(*) FROM new_baskets AS b WHERE b.items @> rule.antecedent) AS n_antecedent,
        (SELECT count(*) FROM new_baskets AS b WHERE b.items @> rule.consequent) AS n_consequent,
        (SELECT count(*) FROM new_baskets AS b WHERE b.items @> rule.items) AS n_both
    FROM ({_RULES}) AS rule
)
SELECT antecedents, consequents, support, confidence, lift, n_antecedent, n_consequent, n_both,
    n_both / nullif(n, 0) AS new_support, n_both / nullif(n_antecedent, 0) AS new_confidence,
    n_both * n / nullif(n_antecedent * n_consequent, 0) AS new_lift,
    n_both > 0 AND 100 * n_both >= n AND 2 * n_both >= n_antecedent AS still_holds
FROM counted
"""
