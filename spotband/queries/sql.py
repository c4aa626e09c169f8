"""Shared SQL expressions and CTEs for the queries' SQL statements (DuckDB dialect)."""


def nan_to_null(expr: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({expr}) THEN {expr} END)"


def fill_zero(expr: str) -> str:
    """Return SQL that replaces null and NaN with 0."""
    return f"coalesce({nan_to_null(expr)}, 0)"


def label(price: str, cutoffs: tuple[int, ...] = (117, 300)) -> str:
    """Return SQL that buckets a price by counting the cutoffs at or below it."""
    return (
        "("
        + " + ".join(f"({fill_zero(price)} >= {cutoff})::INT" for cutoff in cutoffs)
        + ")"
    )


def scheme_label(num_classes: str, price: str) -> str:
    """Return SQL for the regime label under the three-class or six-class scheme."""
    return (
        f"if({num_classes} = 3, {label(price)}, {label(price, (-70, 0, 50, 100, 320))})"
    )


def share(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio that defaults to 0 when the denominator is 0."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def scores(predicted_count: str) -> str:
    """Return SQL for precision, recall and F1 from ``hits``, ``support`` and the predicted count."""
    return f"""{share("hits", predicted_count)} AS "precision", {share("hits", "support")} AS recall,
        {share("2 * hits", f"{predicted_count} + support")} AS f1"""


def suffix(operator: str) -> str:
    """Return SQL that maps a comparison operator to its direction suffix."""
    return f"""CASE WHEN {operator} = '<=' THEN '_LE' WHEN {operator} IN ('>=', '=>') THEN '_GE'
        WHEN {operator} = '=' THEN '_EQ' ELSE '_UNK' END"""


def thresholds(table: str) -> str:
    """Return a subquery that computes the three tier thresholds as a list."""
    return f"""(SELECT quantile_cont(abs(marginalvalue), [0.5, 0.9, 0.99]::DOUBLE[])
        FROM {table} WHERE category = 'Other' AND marginalvalue <> 0)"""


def tier(bounds: str) -> str:
    """Return SQL that buckets the ``Other`` category into tiers using a list of thresholds."""
    return f"""CASE WHEN category <> 'Other' THEN category
        WHEN abs(marginalvalue) >= {bounds}[3] THEN 'Other_Super_High'
        WHEN abs(marginalvalue) >= {bounds}[2] THEN 'Other_High'
        WHEN abs(marginalvalue) >= {bounds}[1] THEN 'Other_Med'
        WHEN abs(marginalvalue) < {bounds}[1] THEN 'Other_Low' ELSE 'Other' END"""


def tiered(table: str) -> str:
    """Return a query that tiers ``Other`` records using thresholds computed from the same table."""
    return f"""SELECT * EXCLUDE (q) REPLACE ({tier("q")} AS category)
        FROM (SELECT *, {thresholds(table)} AS q FROM {table})"""


NAME_RULES = """CASE
    WHEN starts_with(upper(constraintid), 'F_') OR contains(upper(constraintid), '_FCAS')
    THEN 'FCAS' WHEN contains(upper(constraintid), 'RAMP') THEN 'Ramp_Rate' ELSE 'Other' END"""
STATUS_CODE = (
    "CASE price_status WHEN 'FIRM' THEN 1 WHEN 'INTERVENTION' THEN 2 ELSE 0 END"
)
EXACT_SCORE = f"sum(abs({fill_zero('marginalvalue')})::DECIMAL(38, 5))"
HAS_INTERVAL_KEY = "regionid IS NOT NULL AND settlementdate IS NOT NULL"
TIME_ORDER = "settlementdate, regionid, price_seq, summary_seq"

_ANGLE = "2 * pi() * (60 * hour(settlementdate) + minute(settlementdate)) / 1440"
CALENDAR = f"""round(sin({_ANGLE}), 12) + 0 AS time_sin, round(cos({_ANGLE}), 12) + 0 AS time_cos,
    (isodow(settlementdate) - 1)::INT AS weekday, (isodow(settlementdate) >= 6)::INT AS isweekend"""

LATEST_LOOKUP = """register AS (
    SELECT * FROM constraint_lookup WHERE genconid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genconid ORDER BY lookup_seq DESC) = 1)"""

CLASSIFIED = f"""{LATEST_LOOKUP},
classified AS (
    SELECT settlementdate, regionid, constraintid, {nan_to_null("marginalvalue")} AS marginalvalue,
        coalesce(limittype, {NAME_RULES}) AS category, limittype IS NOT NULL AS from_lookup,
        {suffix("constrainttype")} AS suffix
    FROM dispatch_constraint LEFT JOIN register ON constraintid = genconid)"""

SPINE = f"""spine AS (
    SELECT price_seq, summary_seq, regionid, settlementdate, {nan_to_null("rrp")} AS rrp, price_status,
        {nan_to_null("totaldemand")} AS totaldemand,
        {nan_to_null("availablegeneration")} AS availablegeneration,
        {nan_to_null("netinterchange")} AS netinterchange
    FROM dispatch_price JOIN region_summary USING (regionid, settlementdate))"""

ENCODED_SPINE = f"""coded AS (
    SELECT price_seq, summary_seq, regionid, settlementdate, coalesce(rrp, 0) AS rrp,
        ({STATUS_CODE})::DOUBLE AS price_status, coalesce(totaldemand, 0) AS totaldemand,
        coalesce(availablegeneration, 0) AS availablegeneration,
        coalesce(netinterchange, 0) AS netinterchange
    FROM spine)"""

BOUNDARY = f"""{SPINE},
times AS (
    SELECT settlementdate, row_number() OVER (ORDER BY settlementdate) - 1 AS position,
        count(*) OVER () AS distinct_times
    FROM (SELECT DISTINCT settlementdate FROM spine)),
boundary AS (SELECT settlementdate FROM times WHERE position = floor(0.8 * distinct_times))"""

SPIKE_RECORDS = f"""{BOUNDARY},
spikes AS (
    SELECT DISTINCT regionid, settlementdate FROM spine
    WHERE rrp >= 300 AND settlementdate < (FROM boundary)),
spike_records AS (
    SELECT * FROM dispatch_constraint SEMI JOIN spikes USING (regionid, settlementdate))"""

TOP_IDS = f"""{SPIKE_RECORDS},
top_ids AS (
    SELECT row_number() OVER (ORDER BY {EXACT_SCORE} DESC, constraintid)::INT AS rank,
        constraintid, {EXACT_SCORE}::DOUBLE AS score
    FROM spike_records WHERE constraintid IS NOT NULL GROUP BY constraintid QUALIFY rank <= 20)"""

VARIANTS = f"""{CLASSIFIED}, {TOP_IDS},
basic AS (FROM classified),
tiered AS ({tiered("classified")}),
directional AS (SELECT * REPLACE (category || suffix AS category) FROM tiered),
promoted AS (
    SELECT * REPLACE (
        if(constraintid IN (SELECT constraintid FROM top_ids), constraintid, category) AS category)
    FROM classified),
top_k AS ({tiered("promoted")})"""

CURRENT_PRICES = f"""current_prices AS (
    SELECT regionid, settlementdate, price_seq, {nan_to_null("rrp")} AS rrp, price_status
    FROM dispatch_price WHERE {HAS_INTERVAL_KEY}
    QUALIFY row_number() OVER (PARTITION BY regionid, settlementdate ORDER BY price_seq DESC) = 1),
history AS (
    SELECT *, lag(settlementdate) OVER series AS lag_time, lag(rrp) OVER series AS lag_rrp
    FROM current_prices WINDOW series AS (PARTITION BY regionid ORDER BY settlementdate))"""

# After splitting on quotes, only the commas in odd-numbered (unquoted) parts are field delimiters.
PARSED_LINES = r"""split_lines AS (
    SELECT *, list_transform(
        string_split(array_to_string(list_transform(string_split(line, '"'),
            lambda part, i: if(i % 2 = 1, replace(part, ',', chr(1)), part)), '"'), chr(1)),
        lambda cell: nullif(
            if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')) AS cells
    FROM extract_lines),
timed_lines AS (
    SELECT *, if(length(cells[1]) = 19 AND cells[1] = trim(cells[1]),
            try_strptime(cells[1], ['%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']), NULL) AS moment,
        if(feed = 'summary', cells[3:5], cells[3:3]) AS numbers
    FROM split_lines),
judged_lines AS (
    SELECT *, CASE
        WHEN line = '' OR starts_with(line, 'SETTLEMENTDATE') THEN 'skipped'
        WHEN (feed, len(cells)) NOT IN (
            ('price', 3), ('price', 4), ('summary', 5), ('constraint', 3)) THEN 'bad_fields'
        WHEN moment IS NULL THEN 'bad_time'
        WHEN feed <> 'constraint' AND cells[2] IS NULL THEN 'bad_region'
        WHEN len(list_filter(numbers, lambda n: n <> 'NaN' AND NOT (
            regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(n AS DOUBLE)), false)))) > 0 THEN 'bad_number'
        ELSE 'ok' END AS verdict
    FROM timed_lines),
parsed_lines AS (
    SELECT line_seq, file_name, feed, regionid AS file_region, verdict,
        if(verdict = 'ok', moment, NULL) AS settlementdate,
        if(verdict = 'ok', cells, NULL) AS cells,
        if(verdict = 'ok', [try_cast(nullif(n, 'NaN') AS DOUBLE) FOR n IN numbers], NULL) AS numbers
    FROM judged_lines)"""

EVALUATED_FORECASTS = f"""{CURRENT_PRICES},
judged AS (
    SELECT forecast_seq, model_name, regionid, settlementdate, probability, rrp, lag_time, lag_rrp,
        CASE WHEN probability IS NULL OR len(probability) NOT IN (3, 6)
                OR len(list_filter(probability, lambda p: p BETWEEN 0 AND 1)) < len(probability)
            THEN 'bad_probability' WHEN price_seq IS NULL THEN 'no_price' ELSE 'ok' END AS verdict
    FROM regime_forecasts LEFT JOIN history USING (regionid, settlementdate)),
settled AS (
    SELECT *, len(probability)::INT AS classes, {scheme_label("classes", "rrp")} AS label,
        (list_position(probability, list_max(probability)) - 1)::INT AS prediction
    FROM judged WHERE verdict = 'ok')"""
