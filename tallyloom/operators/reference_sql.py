"""Reference SQL for the exact queries, written independently of the Spark plans.

Each constant is a complete DuckDB query over the raw tables registered as
views under their own names (`survey_responses`, `question_catalog`,
`item_aliases`, `survey_editions`, `trend_requests`, `survey_export_lines`).
The formulation deliberately differs from the Spark one: it explodes tokens
to rows, de-duplicates them with DISTINCT and joins aliases relationally.
Tests compare each job with its constant.
"""

from __future__ import annotations

from tallyloom.functions.text import NULL_MARKERS, WHITESPACE

_WS = WHITESPACE.replace("'", "''")
_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)


def _no_marker(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN ({_MARKERS}) THEN NULL ELSE ({expr}) END"


def _has_content(expr: str) -> str:
    return f"coalesce(regexp_matches({expr}, '[^{_WS}]'), false)"


def _ratio(count: str) -> str:
    return f"CASE WHEN base_count > 0 THEN {count}::DOUBLE / base_count ELSE 0.0 END"


_CTES = [
    (
        "cur",
        """SELECT r.* FROM survey_responses r JOIN (
             SELECT survey_year, response_id, max(export_release) AS top_release
             FROM survey_responses GROUP BY survey_year, response_id) m
           ON r.survey_year = m.survey_year AND r.response_id = m.response_id
          AND r.export_release = m.top_release""",
    ),
    (
        "harm",
        f"""SELECT q.dimension, c.survey_year, c.response_id, c.country, c.comp_yearly, c.years_code,
                   {_no_marker("list_filter(c.cells, lambda x: x.header = q.have_header)[1].value")} AS have_raw,
                   {_no_marker("list_filter(c.cells, lambda x: x.header = q.want_header)[1].value")} AS want_raw
            FROM cur c JOIN (SELECT DISTINCT dimension, survey_year, have_header, want_header FROM question_catalog) q
              ON q.survey_year = c.survey_year""",
    ),
    ("h", "SELECT *, row_number() OVER () AS rid FROM harm"),
    (
        "raw_tok",
        """SELECT rid, dimension, survey_year, response_id, 'have' AS side, unnest(string_split(have_raw, ';')) AS t
             FROM h WHERE have_raw IS NOT NULL
           UNION ALL
           SELECT rid, dimension, survey_year, response_id, 'want', unnest(string_split(want_raw, ';'))
             FROM h WHERE want_raw IS NOT NULL""",
    ),
    (
        "tok",
        f"""SELECT rid, dimension, survey_year, response_id, side, trim(t, '{_WS}') AS token
            FROM raw_tok WHERE trim(t, '{_WS}') <> ''""",
    ),
    ("alias", "SELECT DISTINCT dimension, raw_name, canonical_name FROM item_aliases"),
    (
        "items",
        """SELECT DISTINCT t.rid, t.dimension, t.survey_year, t.response_id, t.side,
                  coalesce(a.canonical_name, t.token) AS item
           FROM tok t LEFT JOIN alias a ON a.dimension = t.dimension AND a.raw_name = t.token""",
    ),
    (
        "base",
        f"""SELECT dimension, survey_year,
                   count(*) FILTER (WHERE {_has_content("have_raw")} OR {_has_content("want_raw")}) AS base_count
            FROM harm GROUP BY dimension, survey_year""",
    ),
    (
        "summary",
        """SELECT i.dimension, i.survey_year::INTEGER AS survey_year, i.item,
                  count(*) FILTER (WHERE side = 'have')::BIGINT AS have_count,
                  count(*) FILTER (WHERE side = 'want')::BIGINT AS want_count,
                  b.base_count::BIGINT AS base_count
           FROM items i JOIN base b ON b.dimension = i.dimension AND b.survey_year = i.survey_year
           GROUP BY i.dimension, i.survey_year, i.item, b.base_count""",
    ),
    ("ratios", f"SELECT *, {_ratio('have_count')} AS have_ratio, {_ratio('want_count')} AS want_ratio FROM summary"),
    ("latest", "SELECT dimension, max(survey_year) AS latest_year FROM summary GROUP BY dimension"),
    (
        "ranked_latest",
        """SELECT s.*, row_number() OVER (PARTITION BY s.dimension ORDER BY s.have_count DESC, s.item) AS rank
           FROM summary s JOIN latest l ON l.dimension = s.dimension AND l.latest_year = s.survey_year""",
    ),
]
_CTE_NAMES = [name for name, _ in _CTES]


def _with(last: str, body: str, extra: list[tuple[str, str]] = ()) -> str:
    """`body` preceded by the CTE chain up to and including `last`, then `extra` CTEs."""
    chain = _CTES[: _CTE_NAMES.index(last) + 1] + list(extra)
    return "WITH " + ",\n".join(f"{n} AS ({q})" for n, q in chain) + "\n" + body


def _trend_ctes(top_n: int) -> list[tuple[str, str]]:
    return [
        (
            f"trend{top_n}",
            f"""SELECT r.dimension, r.item, r.survey_year, t.rank::INTEGER AS rank, r.have_ratio, r.want_ratio,
                       r.have_count, r.want_count, r.base_count
                FROM ratios r JOIN (SELECT dimension, item, rank FROM ranked_latest WHERE rank <= {top_n}) t
                  ON t.dimension = r.dimension AND t.item = r.item
                QUALIFY count(*) OVER (PARTITION BY r.dimension, r.item) >= 3""",
        )
    ]


def _ranked_ctes(top_n: int, as_of: int) -> list[tuple[str, str]]:
    return _trend_ctes(top_n) + [
        (
            "target",
            f"""SELECT dimension, coalesce(max(survey_year) FILTER (WHERE survey_year BETWEEN 1970 AND {as_of}),
                                       max(survey_year)) AS as_of_year
                FROM trend{top_n} GROUP BY dimension""",
        ),
        (
            "shares",
            f"""SELECT s.dimension, s.item, t.as_of_year,
                       coalesce(max(s.have_ratio) FILTER (WHERE s.survey_year = t.as_of_year), 0.0) AS latest_share
                FROM trend{top_n} s JOIN target t ON t.dimension = s.dimension
                GROUP BY s.dimension, s.item, t.as_of_year""",
        ),
        (
            "ranked",
            """SELECT dimension, item, row_number() OVER (PARTITION BY dimension ORDER BY latest_share DESC, item)::INTEGER AS rank,
                      as_of_year, latest_share FROM shares""",
        ),
    ]


CURRENT_RESPONSES_SQL = _with("cur", "SELECT * FROM cur")

HARMONIZED_ANSWERS_SQL = _with("harm", "SELECT dimension, survey_year, response_id, have_raw, want_raw FROM harm")

RESPONDENT_ITEMS_SQL = _with("items", "SELECT dimension, survey_year, response_id, side, item FROM items")

BASE_COUNTS_SQL = _with(
    "base",
    """SELECT q.dimension, q.survey_year, coalesce(b.base_count, 0)::BIGINT AS base_count
       FROM (SELECT DISTINCT dimension, survey_year FROM question_catalog) q
       LEFT JOIN base b ON b.dimension = q.dimension AND b.survey_year = q.survey_year""",
)

ALL_DIMENSION_SUMMARY_SQL = _with("summary", "SELECT * FROM summary")

LANGUAGE_SUMMARY_SQL = _with("summary", "SELECT * FROM summary WHERE dimension = 'language'")

WEBFRAME_SUMMARY_SQL = _with("summary", "SELECT * FROM summary WHERE dimension = 'webframe'")

SUMMARY_RATIOS_SQL = _with("ratios", "SELECT * FROM ratios")

CELL_NULL_PROFILE_SQL = f"""
WITH c AS (SELECT survey_year, unnest(cells, recursive := true) FROM survey_responses)
SELECT survey_year, header, count(*)::BIGINT AS cells,
       count(*) FILTER (WHERE value IS NULL OR value IN ({_MARKERS}))::BIGINT AS null_cells,
       count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN ({_MARKERS}) AND NOT {_has_content("value")})::BIGINT AS blank_cells,
       count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN ({_MARKERS}) AND {_has_content("value")})::BIGINT AS answered_cells
FROM c GROUP BY survey_year, header
"""

VALIDATE_CATALOG_HEADERS_SQL = """
WITH present AS (SELECT DISTINCT survey_year, u.header AS header
                 FROM (SELECT survey_year, unnest(cells) AS u FROM survey_responses)),
q AS (SELECT DISTINCT dimension, survey_year, have_header, want_header FROM question_catalog),
found AS (
  SELECT q.dimension, q.survey_year, h.header IS NOT NULL AS have_found, w.header IS NOT NULL AS want_found
  FROM q LEFT JOIN present h ON h.survey_year = q.survey_year AND h.header = q.have_header
         LEFT JOIN present w ON w.survey_year = q.survey_year AND w.header = q.want_header)
SELECT dimension, survey_year, have_found, want_found, have_found AND want_found AS ok FROM found
"""

SUBMISSION_WINDOW_CHECK_SQL = """
SELECT r.survey_year, bool_or(e.survey_year IS NOT NULL) AS has_edition, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE r.submitted_at < e.opens_at)::BIGINT AS early_rows,
       count(*) FILTER (WHERE e.survey_year IS NULL OR r.submitted_at BETWEEN e.opens_at AND e.closes_at)::BIGINT AS on_time_rows,
       count(*) FILTER (WHERE r.submitted_at > e.closes_at)::BIGINT AS late_rows,
       max(floor(epoch_us(r.submitted_at) / 1e6 - epoch_us(e.closes_at) / 1e6)) FILTER (WHERE r.submitted_at > e.closes_at)::BIGINT
         AS max_late_seconds
FROM survey_responses r LEFT JOIN survey_editions e ON e.survey_year = r.survey_year
GROUP BY r.survey_year
"""

LATEST_YEAR_SQL = _with("latest", "SELECT dimension, latest_year FROM latest")

LATEST_YEAR_SLICE_SQL = _with(
    "latest",
    """SELECT r.dimension, r.survey_year, r.item, r.have_count, r.want_count, r.base_count, r.have_ratio, r.want_ratio
       FROM ratios r JOIN latest l ON l.dimension = r.dimension AND l.latest_year = r.survey_year""",
)

TOP_ITEMS_SQL = _with(
    "ranked_latest",
    """SELECT dimension, rank::INTEGER AS rank, item, survey_year, have_count, want_count, base_count
       FROM ranked_latest WHERE rank <= 5""",
)

TRENDS_SQL = _with("ranked_latest", "SELECT * FROM trend5", _trend_ctes(5))

NAMED_ITEM_TRENDS_SQL = _with(
    "ratios",
    """SELECT dimension, item, survey_year, have_ratio, want_ratio, have_count, want_count, base_count
       FROM ratios WHERE dimension = 'language' AND item IN ('Tallow', 'Opaline', 'Wren', 'tallow', 'zzz')
       QUALIFY count(*) OVER (PARTITION BY dimension, item) >= 3""",
)

RANKED_SERIES_SQL = _with(
    "ranked_latest",
    """SELECT dimension, item, rank, ((rank - 1) % 24)::INTEGER AS slot, rank <= 3 AS selected, as_of_year, latest_share
       FROM ranked""",
    _ranked_ctes(24, 2023),
)

YEAR_AXIS_SQL = _with(
    "ranked_latest",
    """SELECT dimension, survey_year, (row_number() OVER (PARTITION BY dimension ORDER BY survey_year) - 1)::INTEGER AS position
       FROM (SELECT DISTINCT dimension, survey_year FROM trend24)""",
    _trend_ctes(24),
)

ISOLATED_POINTS_SQL = _with(
    "ranked_latest",
    """SELECT g.dimension, g.item, g.survey_year FROM (
         SELECT i.dimension, i.item, a.survey_year, p.survey_year IS NOT NULL AS has_point,
                lag(p.survey_year IS NOT NULL, 1, false) OVER w AS prev_point,
                lead(p.survey_year IS NOT NULL, 1, false) OVER w AS next_point
         FROM (SELECT DISTINCT dimension, item FROM trend5) i
         JOIN (SELECT DISTINCT dimension, survey_year FROM trend5) a ON a.dimension = i.dimension
         LEFT JOIN trend5 p ON p.dimension = i.dimension AND p.item = i.item AND p.survey_year = a.survey_year
         WINDOW w AS (PARTITION BY i.dimension, i.item ORDER BY a.survey_year)) g
       WHERE has_point AND NOT prev_point AND NOT next_point""",
    _trend_ctes(5),
)

DASHBOARD_DATASET_SQL = _with(
    "ranked_latest",
    """SELECT dimension, item, survey_year, value, rank, slot, selected, is_isolated,
              CASE WHEN m = 0 THEN 1.0 ELSE least(1.0, 1.08 * m) END AS y_max
       FROM (
         SELECT g.*, max(value) FILTER (WHERE selected) OVER (PARTITION BY dimension) AS m,
                value IS NOT NULL AND lag(value) OVER w IS NULL AND lead(value) OVER w IS NULL AS is_isolated
         FROM (
           SELECT k.dimension, k.item, a.survey_year, p.have_ratio AS value, k.rank,
                  ((k.rank - 1) % 24)::INTEGER AS slot, k.rank <= 3 AS selected
           FROM ranked k
           JOIN (SELECT DISTINCT dimension, survey_year FROM trend24) a ON a.dimension = k.dimension
           LEFT JOIN trend24 p ON p.dimension = k.dimension AND p.item = k.item AND p.survey_year = a.survey_year) g
         WINDOW w AS (PARTITION BY dimension, item ORDER BY survey_year))""",
    _ranked_ctes(24, 2026),
)

CHART_PEAKS_SQL = _with(
    "ranked_latest",
    """SELECT dimension, metric, peak, CASE WHEN peak = 0 THEN 1.0 ELSE least(1.0, 1.08 * peak) END AS y_max
       FROM (
         SELECT p.dimension, 'have' AS metric, max(p.have_ratio) AS peak
         FROM trend24 p JOIN ranked k ON k.dimension = p.dimension AND k.item = p.item AND k.rank <= 3 GROUP BY p.dimension
         UNION ALL
         SELECT p.dimension, 'want', max(p.want_ratio)
         FROM trend24 p JOIN ranked k ON k.dimension = p.dimension AND k.item = p.item AND k.rank <= 3 GROUP BY p.dimension)""",
    _ranked_ctes(24, 2026),
)

TREND_DOCUMENT_POINTS_SQL = _with(
    "ranked_latest",
    """SELECT dimension, item, survey_year AS year, have_ratio, want_ratio, have_count, want_count, base_count FROM trend5""",
    _trend_ctes(5),
)

PERCENT_LABELS_SQL = _with(
    "ratios",
    """SELECT dimension, survey_year, item,
              printf('%.1f', round((have_ratio * 100)::DECIMAL(38, 18), 1)) || '%' AS have_label,
              round(have_ratio * 100)::BIGINT::VARCHAR || '%' AS have_label_whole,
              printf('%.1f', round((want_ratio * 100)::DECIMAL(38, 18), 1)) || '%' AS want_label,
              round(want_ratio * 100)::BIGINT::VARCHAR || '%' AS want_label_whole
       FROM ratios""",
)

SPELLING_INVENTORY_SQL = _with(
    "alias",
    """SELECT t.dimension, t.token AS spelling, coalesce(a.canonical_name, t.token) AS canonical,
              coalesce(a.canonical_name <> t.token, false) AS aliased,
              count(*)::BIGINT AS token_count, min(t.survey_year)::INTEGER AS first_year, max(t.survey_year)::INTEGER AS last_year
       FROM tok t LEFT JOIN alias a ON a.dimension = t.dimension AND a.raw_name = t.token
       GROUP BY t.dimension, t.token, a.canonical_name""",
)

ALIAS_CANDIDATES_SQL = _with(
    "summary",
    """SELECT a.dimension, a.item, b.item AS other_item, a.folded, a.have_total, a.want_total
       FROM names a JOIN names b ON a.dimension = b.dimension AND a.folded = b.folded AND a.item <> b.item""",
    [
        (
            "names",
            """SELECT dimension, item, regexp_replace(lower(item), '[^\\p{L}\\p{N}]', '', 'g') AS folded,
                      sum(have_count)::BIGINT AS have_total, sum(want_count)::BIGINT AS want_total
               FROM summary GROUP BY dimension, item HAVING folded <> ''""",
        )
    ],
)

_REQUEST_CTES = [
    (
        "rq",
        """SELECT request_id, lower(any_value(dimension)) AS dimension, any_value(items) AS items,
                  coalesce(any_value(top_n), 5) AS n
           FROM trend_requests GROUP BY request_id""",
    ),
    (
        "screen",
        """SELECT *, CASE WHEN n < 1 OR n > 50 THEN 'bad_top_n'
                          WHEN dimension NOT IN (SELECT dimension FROM question_catalog) THEN 'bad_dimension' END AS status
           FROM rq""",
    ),
    (
        "named",
        """SELECT DISTINCT request_id, dimension, unnest(items) AS item
           FROM screen WHERE status IS NULL AND items IS NOT NULL AND len(items) > 0""",
    ),
    (
        "named_rows",
        """SELECT n.request_id, r.dimension, r.item, r.survey_year, r.have_ratio, r.want_ratio,
                  r.have_count, r.want_count, r.base_count
           FROM named n JOIN ratios r ON r.dimension = n.dimension AND r.item = n.item
           QUALIFY count(*) OVER (PARTITION BY n.request_id, r.item) >= 3""",
    ),
    (
        "cand",
        """SELECT r.*, k.rank FROM ratios r JOIN ranked_latest k ON k.dimension = r.dimension AND k.item = r.item
           WHERE k.rank <= 50 QUALIFY count(*) OVER (PARTITION BY r.dimension, r.item) >= 3""",
    ),
    (
        "top_rows",
        """SELECT q.request_id, c.dimension, c.item, c.survey_year, c.have_ratio, c.want_ratio,
                  c.have_count, c.want_count, c.base_count
           FROM screen q JOIN cand c ON c.dimension = q.dimension AND c.rank <= q.n
           WHERE q.status IS NULL AND (q.items IS NULL OR len(q.items) = 0)""",
    ),
    ("answers", "SELECT * FROM named_rows UNION ALL SELECT * FROM top_rows"),
]

ANSWER_TREND_REQUESTS_SQL = _with("ranked_latest", "SELECT * FROM answers", _REQUEST_CTES)

VALIDATE_TREND_REQUESTS_SQL = _with(
    "ranked_latest",
    """SELECT s.request_id, s.dimension,
              coalesce(s.status, CASE WHEN coalesce(a.series, 0) = 0 THEN 'no_data' ELSE 'ok' END) AS status,
              CASE WHEN s.status IS NULL AND coalesce(a.series, 0) > 0 THEN a.series ELSE 0 END::BIGINT AS series
       FROM screen s LEFT JOIN (SELECT request_id, count(DISTINCT item) AS series FROM answers GROUP BY request_id) a
         ON a.request_id = s.request_id""",
    _REQUEST_CTES,
)

ITEM_MOMENTUM_SQL = _with(
    "ratios",
    """SELECT dimension, item, survey_year, have_ratio, want_ratio, previous_year, have_change, want_change,
              CASE WHEN previous_year IS NULL THEN 'new' WHEN have_change > 0 THEN 'rising'
                   WHEN have_change < 0 THEN 'falling' ELSE 'flat' END AS movement
       FROM (SELECT dimension, item, survey_year, have_ratio, want_ratio,
                    lag(survey_year) OVER w AS previous_year,
                    have_ratio - lag(have_ratio) OVER w AS have_change,
                    want_ratio - lag(want_ratio) OVER w AS want_change
             FROM ratios WINDOW w AS (PARTITION BY dimension, item ORDER BY survey_year))""",
)

ADMIRED_AND_DESIRED_SQL = _with(
    "summary",
    """SELECT s.dimension, s.survey_year, s.item, s.have_count, s.want_count, coalesce(b.both_count, 0)::BIGINT AS both_count,
              s.base_count,
              CASE WHEN s.have_count > 0 THEN coalesce(b.both_count, 0)::DOUBLE / s.have_count ELSE 0.0 END AS admired,
              CASE WHEN s.base_count > 0 THEN s.want_count::DOUBLE / s.base_count ELSE 0.0 END AS desired
       FROM summary s LEFT JOIN (
         SELECT h.dimension, h.survey_year, h.item, count(*) AS both_count
         FROM items h JOIN items w ON w.rid = h.rid AND w.item = h.item AND w.side = 'want'
         WHERE h.side = 'have' GROUP BY h.dimension, h.survey_year, h.item) b
         ON b.dimension = s.dimension AND b.survey_year = s.survey_year AND b.item = s.item""",
)

COUNTRY_ITEM_SHARES_SQL = _with(
    "items",
    f"""SELECT dimension, survey_year, country, item, have_count, want_count, base_count,
               {_ratio("have_count")} AS have_ratio, {_ratio("want_count")} AS want_ratio
        FROM (SELECT h.dimension, h.survey_year, h.country, i.item,
                     count(*) FILTER (WHERE i.side = 'have')::BIGINT AS have_count,
                     count(*) FILTER (WHERE i.side = 'want')::BIGINT AS want_count
              FROM items i JOIN h ON h.rid = i.rid GROUP BY ALL)
        JOIN (SELECT dimension, survey_year, country, count(*)::BIGINT AS base_count FROM h
              WHERE {_has_content("have_raw")} OR {_has_content("want_raw")} GROUP BY ALL)
        USING (dimension, survey_year, country)""",
)

TREND_REQUESTS_BY_METRIC_SQL = _with(
    "ranked_latest",
    """SELECT g.request_id, g.dimension, g.item, g.survey_year, g.value, r.rank, r.rank <= 3 AS selected,
              g.value IS NOT NULL AND lag(g.value) OVER w IS NULL AND lead(g.value) OVER w IS NULL AS is_isolated, p.y_max
       FROM grid g JOIN placed r USING (request_id, item) JOIN peaks p USING (request_id)
       WINDOW w AS (PARTITION BY g.request_id, g.item ORDER BY g.survey_year)""",
    _REQUEST_CTES
    + [
        (
            "points",
            """SELECT a.*, CASE WHEN q.metric IS NULL OR q.metric = 'have' THEN a.have_ratio ELSE a.want_ratio END AS value,
                      coalesce(q.as_of_year, 2026) AS as_of
               FROM answers a JOIN (SELECT DISTINCT request_id, metric, as_of_year FROM trend_requests) q USING (request_id)""",
        ),
        (
            "targets",
            """SELECT request_id, coalesce(max(survey_year) FILTER (WHERE survey_year BETWEEN 1970 AND as_of), max(survey_year)) AS year
               FROM points GROUP BY request_id""",
        ),
        (
            "placed",
            """SELECT request_id, item, row_number() OVER (PARTITION BY request_id ORDER BY share DESC, item)::INTEGER AS rank
               FROM (SELECT request_id, item, coalesce(max(have_ratio) FILTER (WHERE survey_year = year), 0.0) AS share
                     FROM points JOIN targets USING (request_id) GROUP BY request_id, item)""",
        ),
        (
            "peaks",
            """SELECT request_id, CASE WHEN max(value) = 0 THEN 1.0 ELSE least(1.0, 1.08 * max(value)) END::DOUBLE AS y_max
               FROM points JOIN placed USING (request_id, item) WHERE rank <= 3 GROUP BY request_id""",
        ),
        (
            "grid",
            """SELECT i.request_id, i.dimension, i.item, y.survey_year, v.value
               FROM (SELECT DISTINCT request_id, dimension, item FROM points) i
               JOIN (SELECT DISTINCT request_id, survey_year FROM points) y USING (request_id)
               LEFT JOIN points v ON v.request_id = i.request_id AND v.item = i.item AND v.survey_year = y.survey_year""",
        ),
    ],
)

_PAY = "CASE WHEN regexp_full_match(comp_yearly, '[0-9]+') THEN try_cast(comp_yearly AS BIGINT) END"

TECHNOLOGY_PAY_SQL = _with(
    "items",
    """SELECT u.dimension, u.survey_year, u.item, count(*)::BIGINT AS paid_users, median(u.pay)::DOUBLE AS median_pay,
              CASE WHEN e.pay <> 0 THEN median(u.pay) / e.pay END AS pay_ratio
       FROM users u JOIN everyone e USING (survey_year) WHERE u.pay IS NOT NULL
       GROUP BY u.dimension, u.survey_year, u.item, e.pay""",
    [
        ("users", f"SELECT i.dimension, i.survey_year, i.item, {_PAY} AS pay FROM items i JOIN h USING (rid) WHERE i.side = 'have'"),
        ("everyone", f"SELECT survey_year, median({_PAY})::DOUBLE AS pay FROM cur GROUP BY survey_year"),
    ],
)

NEXT_TECHNOLOGIES_SQL = _with(
    "summary",
    """SELECT m.dimension, m.survey_year, m.from_item, m.to_item, m.movers, s.have_count AS from_users,
              m.movers::DOUBLE / s.have_count AS share
       FROM moves m JOIN summary s ON s.dimension = m.dimension AND s.survey_year = m.survey_year AND s.item = m.from_item""",
    [
        (
            "moves",
            """SELECT f.dimension, f.survey_year, f.item AS from_item, t.item AS to_item, count(*)::BIGINT AS movers
               FROM items f JOIN items t ON t.rid = f.rid AND f.side = 'have' AND t.side = 'want'
               WHERE NOT EXISTS (SELECT 1 FROM items u WHERE u.rid = f.rid AND u.side = 'have' AND u.item = t.item)
               GROUP BY f.dimension, f.survey_year, f.item, t.item""",
        )
    ],
)

_YEARS = """CASE years_code WHEN 'Less than 1 year' THEN 0 WHEN 'More than 50 years' THEN 51
            ELSE CASE WHEN regexp_full_match(years_code, '[0-9]+') THEN try_cast(years_code AS INTEGER) END END"""

BALANCED_SHARES_SQL = _with(
    "summary",
    """SELECT s.dimension, s.survey_year, s.item, p.have / t.w AS balanced_have_ratio, p.want / t.w AS balanced_want_ratio,
              s.have_count::DOUBLE / s.base_count AS have_ratio, s.want_count::DOUBLE / s.base_count AS want_ratio
       FROM summary s JOIN picked p USING (dimension, survey_year, item) JOIN totals t USING (dimension, survey_year)""",
    [
        (
            "people",
            f"""SELECT rid, dimension, survey_year,
                       {{'place': coalesce([country], []), 'band': (SELECT count(*) FROM (VALUES (0), (2), (5), (10), (20), (30)) l(y) WHERE y <= {_YEARS})}} AS g
                FROM h WHERE {_has_content("have_raw")} OR {_has_content("want_raw")}""",
        ),
        ("sizes", "SELECT dimension, survey_year, g, count(*)::DOUBLE AS b FROM people GROUP BY ALL"),
        ("weighed", "SELECT *, sum(b) OVER (PARTITION BY dimension, g) AS w FROM sizes"),
        ("totals", "SELECT dimension, survey_year, sum(w) AS w FROM weighed GROUP BY ALL"),
        (
            "picked",
            """SELECT i.dimension, i.survey_year, i.item, coalesce(sum(w / b) FILTER (WHERE side = 'have'), 0) AS have,
                      coalesce(sum(w / b) FILTER (WHERE side = 'want'), 0) AS want
               FROM items i JOIN people p USING (rid)
               JOIN weighed z ON z.dimension = p.dimension AND z.survey_year = p.survey_year AND z.g = p.g
               GROUP BY i.dimension, i.survey_year, i.item""",
        ),
    ],
)

CATALOG_CANDIDATES_SQL = _with(
    "summary",
    """SELECT survey_year, header, dimension, count(*)::BIGINT AS names_given, count(k.item)::BIGINT AS names_known,
              count(k.item)::DOUBLE / count(*) AS known_share
       FROM named n LEFT JOIN (SELECT DISTINCT dimension, item FROM summary) k USING (dimension, item)
       GROUP BY survey_year, header, dimension HAVING count(k.item) > 0""",
    [
        ("flat", "SELECT survey_year, unnest(cells, recursive := true) FROM cur"),
        (
            "unlisted",
            f"""SELECT row_number() OVER () AS cell, survey_year, header, {_no_marker("value")} AS value FROM flat f
                WHERE header IS NOT NULL AND NOT EXISTS (
                  SELECT 1 FROM question_catalog q WHERE q.survey_year = f.survey_year AND f.header IN (q.have_header, q.want_header))""",
        ),
        ("pieces", f"SELECT cell, survey_year, header, trim(t, '{_WS}') AS token FROM (SELECT *, unnest(string_split(value, ';')) AS t FROM unlisted)"),
        (
            "named",
            """SELECT DISTINCT cell, survey_year, header, d.dimension, coalesce(a.canonical_name, token) AS item
               FROM pieces CROSS JOIN (SELECT DISTINCT dimension FROM question_catalog) d
               LEFT JOIN alias a ON a.dimension = d.dimension AND a.raw_name = token WHERE token <> ''""",
        ),
    ],
)

# Queries whose result equals a job's output row for row, keyed by job name.
REFERENCE_SQL = {
    "current_responses": CURRENT_RESPONSES_SQL,
    "harmonized_answers": HARMONIZED_ANSWERS_SQL,
    "respondent_items": RESPONDENT_ITEMS_SQL,
    "base_counts": BASE_COUNTS_SQL,
    "all_dimension_summary": ALL_DIMENSION_SUMMARY_SQL,
    "dimension_summary": LANGUAGE_SUMMARY_SQL,
    "refresh_summary_years": ALL_DIMENSION_SUMMARY_SQL,
    "stream_year_counts": ALL_DIMENSION_SUMMARY_SQL,
    "summary_ratios": SUMMARY_RATIOS_SQL,
    "scan_dimension": WEBFRAME_SUMMARY_SQL,
    "cell_null_profile": CELL_NULL_PROFILE_SQL,
    "validate_catalog_headers": VALIDATE_CATALOG_HEADERS_SQL,
    "submission_window_check": SUBMISSION_WINDOW_CHECK_SQL,
    "latest_year": LATEST_YEAR_SQL,
    "latest_year_slice": LATEST_YEAR_SLICE_SQL,
    "top_items": TOP_ITEMS_SQL,
    "trends": TRENDS_SQL,
    "named_item_trends": NAMED_ITEM_TRENDS_SQL,
    "ranked_series": RANKED_SERIES_SQL,
    "year_axis": YEAR_AXIS_SQL,
    "isolated_points": ISOLATED_POINTS_SQL,
    "dashboard_dataset": DASHBOARD_DATASET_SQL,
    "chart_peaks": CHART_PEAKS_SQL,
    "percent_labels": PERCENT_LABELS_SQL,
    "spelling_inventory": SPELLING_INVENTORY_SQL,
    "alias_candidates": ALIAS_CANDIDATES_SQL,
    "answer_trend_requests": ANSWER_TREND_REQUESTS_SQL,
    "stream_trend_requests": ANSWER_TREND_REQUESTS_SQL,
    "validate_trend_requests": VALIDATE_TREND_REQUESTS_SQL,
    "item_momentum": ITEM_MOMENTUM_SQL,
    "admired_and_desired": ADMIRED_AND_DESIRED_SQL,
    "country_item_shares": COUNTRY_ITEM_SHARES_SQL,
    "trend_requests_by_metric": TREND_REQUESTS_BY_METRIC_SQL,
    "technology_pay": TECHNOLOGY_PAY_SQL,
    "next_technologies": NEXT_TECHNOLOGIES_SQL,
    "balanced_shares": BALANCED_SHARES_SQL,
    "catalog_candidates": CATALOG_CANDIDATES_SQL,
}
