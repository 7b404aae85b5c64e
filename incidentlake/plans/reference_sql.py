"""Reference SQL for the read-only jobs, for checking them against DuckDB.

Each constant is a complete DuckDB query over the four delivery tables,
registered as views named ``archives``, ``archive_members``,
``street_records`` and ``outcome_records``. They restate the rules directly and
naively (windows, correlated subqueries, the join before deduplication) so
that they check the Spark jobs, which compute the same results differently.
"""

from __future__ import annotations

from incidentlake.schemas import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _coord(c: str) -> str:
    return f"(CASE WHEN isfinite(TRY_CAST({_clean(c)} AS DOUBLE)) THEN TRY_CAST({_clean(c)} AS DOUBLE) END)"


# The staging rules, from members to staged places and outcomes, as CTEs.
STAGING_CTES = f"""
m AS (
  SELECT member_id, archive_id, member_path, header_line, size_bytes,
         string_split(member_path, '/')[-1] AS file_name,
         CASE WHEN strpos(member_path, '/') > 0
              THEN left(member_path, length(member_path) - length(string_split(member_path, '/')[-1]) - 1)
         END AS folder
  FROM archive_members
),
df AS (
  SELECT *, CASE WHEN contains(file_name, 'outcomes') THEN 'outcomes' ELSE 'street' END AS kind,
         coalesce(CASE WHEN contains(file_name, 'outcomes')
                       THEN list_has_all(string_split(header_line, ','), ['Crime ID', 'Outcome type'])
                       ELSE list_has_all(string_split(header_line, ','),
                            ['Crime ID', 'Month', 'Reported by', 'Longitude', 'Latitude', 'Crime type',
                             'Last outcome category'])
                  END, false) AS header_ok
  FROM m WHERE folder IS NOT NULL AND suffix(file_name, '.csv')
),
v AS (
  SELECT a.archive_id,
         coalesce(a.size_bytes >= 1000000, false) AS size_ok,
         coalesce((SELECT bool_and(regexp_full_match(m.folder, '[0-3]{{4}}-[0-9]{{2}}')) FROM m
                   WHERE m.archive_id = a.archive_id AND m.folder IS NOT NULL), true) AS folders_ok,
         coalesce((SELECT bool_and(df.header_ok) FROM df WHERE df.archive_id = a.archive_id), true) AS headers_ok
  FROM archives a
),
validated AS (
  SELECT archive_id, size_ok, folders_ok, headers_ok, size_ok AND folders_ok AND headers_ok AS accepted FROM v
),
acc AS (
  SELECT a.archive_id, a.received_at FROM archives a JOIN validated USING (archive_id) WHERE accepted
),
ranked AS (
  SELECT df.*, acc.received_at,
         row_number() OVER (PARTITION BY df.member_path ORDER BY acc.received_at DESC, df.archive_id DESC) AS rn,
         count(*) OVER (PARTITION BY df.member_path) AS versions
  FROM df JOIN acc USING (archive_id)
),
cur AS (SELECT * FROM ranked WHERE rn = 1),
sr AS (
  SELECT s.member_id, cur.folder AS source_month,
         {_clean('s.crime_id')} AS crime_id, {_clean('s.month')} AS month,
         {_clean('s.reported_by')} AS reported_by,
         {_coord('s.longitude')} AS longitude, {_coord('s.latitude')} AS latitude,
         {_clean('s.crime_type')} AS crime_type,
         {_clean('s.last_outcome_category')} AS last_outcome_category
  FROM street_records s JOIN cur ON s.member_id = cur.member_id AND cur.kind = 'street'
),
places AS (
  SELECT crime_id, month, reported_by, longitude, latitude, crime_type, last_outcome_category, source_month
  FROM sr WHERE crime_id IS NOT NULL
    AND member_id IN (SELECT member_id FROM sr WHERE crime_id IS NOT NULL GROUP BY member_id HAVING count(*) >= 2)
),
orr AS (
  SELECT o.member_id, cur.folder AS source_month,
         {_clean('o.crime_id')} AS crime_id, {_clean('o.outcome_type')} AS outcome_type
  FROM outcome_records o JOIN cur ON o.member_id = cur.member_id AND cur.kind = 'outcomes'
),
outcomes AS (
  SELECT crime_id, outcome_type, source_month
  FROM orr WHERE crime_id IS NOT NULL
    AND member_id IN (SELECT member_id FROM orr WHERE crime_id IS NOT NULL GROUP BY member_id HAVING count(*) >= 2)
),
joined AS (
  SELECT p.crime_id, p.month, p.reported_by, p.longitude, p.latitude, p.crime_type,
         p.last_outcome_category, q.outcome_type
  FROM places p LEFT JOIN outcomes q ON p.crime_id = q.crime_id
),
merged AS (
  SELECT crime_id AS crimeId, reported_by AS districtName, latitude, longitude,
         crime_type AS crimeType, coalesce(outcome_type, last_outcome_category) AS lastOutcome
  FROM (SELECT DISTINCT * FROM joined) d
)
"""


def _with(body: str, ctes: str = "") -> str:
    """The staging CTEs, any further CTEs, then the final SELECT."""
    extra = (",\n" + ctes.strip()) if ctes.strip() else ""
    return "WITH " + STAGING_CTES.strip() + extra + "\n" + body.strip() + "\n"


def _pct(cases: str, total: str) -> str:
    return f"CAST((20000 * {cases} + {total}) // (2 * {total}) AS DOUBLE) / 100"


def _share(keys: str) -> str:
    return _with(
        f"""
SELECT {keys}, cases, {_pct('cases', 'total')} AS percent
FROM (SELECT {keys}, count(*) AS cases FROM merged GROUP BY ALL) g
CROSS JOIN (SELECT count(*) AS total FROM merged) t
"""
    )


VALIDATE_ARCHIVES_SQL = _with("SELECT * FROM validated")

DISCOVER_FILES_SQL = """
WITH m AS (
  SELECT member_id, archive_id, size_bytes,
         string_split(member_path, '/')[-1] AS file_name,
         CASE WHEN strpos(member_path, '/') > 0
              THEN left(member_path, length(member_path) - length(string_split(member_path, '/')[-1]) - 1)
         END AS folder
  FROM archive_members
)
SELECT member_id, archive_id, folder, file_name, folder IS NOT NULL AS in_leaf_folder,
       coalesce(regexp_full_match(folder, '[0-3]{4}-[0-9]{2}'), false) AS month_ok,
       suffix(file_name, '.csv') AS is_csv,
       CASE WHEN folder IS NOT NULL AND suffix(file_name, '.csv')
            THEN CASE WHEN contains(file_name, 'outcomes') THEN 'outcomes' ELSE 'street' END END AS kind,
       size_bytes
FROM m
"""

CHECK_FILE_SIZES_SQL = """
SELECT archive_id, size_bytes, coalesce(size_bytes >= 1000000, false) AS passed FROM archives
"""

CHECK_MONTH_FOLDERS_SQL = _with(
    """
SELECT archive_id, folder, count(*) AS files, regexp_full_match(folder, '[0-3]{4}-[0-9]{2}') AS passed
FROM m WHERE folder IS NOT NULL GROUP BY archive_id, folder
"""
)

CHECK_REQUIRED_COLUMNS_SQL = _with(
    """
SELECT member_id, archive_id, member_path, kind, req AS missing_column
FROM (
  SELECT df.*, unnest(CASE WHEN kind = 'outcomes' THEN ['Crime ID', 'Outcome type']
                      ELSE ['Crime ID', 'Month', 'Reported by', 'Longitude', 'Latitude', 'Crime type',
                            'Last outcome category'] END) AS req
  FROM df
) x
WHERE NOT coalesce(list_contains(string_split(header_line, ','), req), false)
"""
)

READ_PLACES_SQL = """
SELECT s.member_id, s.crime_id, s.month, s.reported_by,
       CASE WHEN isfinite(TRY_CAST(s.longitude AS DOUBLE)) THEN TRY_CAST(s.longitude AS DOUBLE) END AS longitude,
       CASE WHEN isfinite(TRY_CAST(s.latitude AS DOUBLE)) THEN TRY_CAST(s.latitude AS DOUBLE) END AS latitude,
       s.crime_type, s.last_outcome_category
FROM street_records s JOIN archive_members m USING (member_id)
WHERE suffix(m.member_path, '.csv') AND NOT contains(string_split(m.member_path, '/')[-1], 'outcomes')
"""

READ_OUTCOMES_SQL = """
SELECT o.member_id, o.crime_id, o.outcome_type
FROM outcome_records o JOIN archive_members m USING (member_id)
WHERE suffix(m.member_path, '.csv') AND contains(string_split(m.member_path, '/')[-1], 'outcomes')
"""

STAGED_PLACES_SQL = _with("SELECT * FROM places")
STAGED_OUTCOMES_SQL = _with("SELECT * FROM outcomes")
MERGED_SQL = _with("SELECT * FROM merged")

MERGED_SENTINEL_SQL = _with(
    """
SELECT crime_id AS crimeId, reported_by AS districtName, latitude, longitude, crime_type AS crimeType,
       CASE WHEN outcome_type IS NOT NULL AND outcome_type <> 'null' THEN outcome_type
            ELSE last_outcome_category END AS lastOutcome
FROM sj
""",
    """
sp AS (
  SELECT coalesce(crime_id, 'null') AS crime_id, coalesce(month, 'null') AS month,
         coalesce(reported_by, 'null') AS reported_by,
         coalesce(longitude, CAST('-0.0' AS DOUBLE)) AS longitude,
         coalesce(latitude, CAST('-0.0' AS DOUBLE)) AS latitude,
         coalesce(crime_type, 'null') AS crime_type,
         coalesce(last_outcome_category, 'null') AS last_outcome_category
  FROM places
),
so AS (SELECT crime_id, coalesce(outcome_type, 'null') AS outcome_type FROM outcomes),
sj AS (SELECT DISTINCT p.*, q.outcome_type FROM sp p LEFT JOIN so q ON p.crime_id = q.crime_id)
""",
)

KPI_CRIME_TYPES_SQL = _share("crimeType")
KPI_CRIME_TYPES_BY_DISTRICT_SQL = _share("crimeType, districtName")
KPI_OUTCOMES_BY_DISTRICT_SQL = _share("lastOutcome, districtName")
KPI_DISTRICTS_SQL = _share("districtName")
KPI_OUTCOMES_SQL = _share("lastOutcome")
CRIME_TYPE_OUTCOME_MATRIX_SQL = _share("crimeType, lastOutcome")

ALL_KPIS_SQL = _with(
    f"""
SELECT kpi, crimeType, lastOutcome, districtName, cases, {_pct('cases', 'total')} AS percent
FROM (
  SELECT 'crime_types_count' AS kpi, crimeType, NULL AS lastOutcome, NULL AS districtName, count(*) AS cases
  FROM merged GROUP BY crimeType
  UNION ALL
  SELECT 'crime_types_by_disctrict_count', crimeType, NULL, districtName, count(*) FROM merged GROUP BY 2, 4
  UNION ALL
  SELECT 'outcome_by_disctrict_count', NULL, lastOutcome, districtName, count(*) FROM merged GROUP BY 3, 4
  UNION ALL
  SELECT 'occurences_by_district', NULL, NULL, districtName, count(*) FROM merged GROUP BY 4
  UNION ALL
  SELECT 'outcomes_count', NULL, lastOutcome, NULL, count(*) FROM merged GROUP BY 3
) k CROSS JOIN (SELECT count(*) AS total FROM merged) t
"""
)

_MEMBER_ROWS = """
mr AS (
  SELECT member_id, count(*) AS raw_rows, count(*) FILTER (WHERE crime_id IS NOT NULL AND crime_id NOT IN ({t})) AS keyed_rows
  FROM (SELECT member_id, crime_id FROM street_records UNION ALL SELECT member_id, crime_id FROM outcome_records) r
  GROUP BY member_id
)
""".replace("{t}", _TOKENS)

STAGED_FILE_MANIFEST_SQL = _with(
    """
SELECT cur.member_path, cur.kind, cur.folder AS source_month, cur.file_name, cur.archive_id, cur.member_id,
       coalesce(mr.raw_rows, 0) AS raw_rows,
       CASE WHEN coalesce(mr.keyed_rows, 0) >= 2 THEN mr.keyed_rows ELSE 0 END AS kept_rows,
       cur.versions
FROM cur LEFT JOIN mr USING (member_id)
""",
    _MEMBER_ROWS,
)

SKIPPED_FILES_REPORT_SQL = _with(
    """
SELECT * FROM (
  SELECT m.member_id, m.archive_id, m.member_path,
         CASE WHEN NOT coalesce(v.accepted, false) THEN 'archive_rejected'
              WHEN m.folder IS NULL THEN 'outside_month_folder'
              WHEN NOT suffix(m.file_name, '.csv') THEN 'not_csv'
              WHEN r.rn <> 1 THEN 'replaced'
              WHEN coalesce(mr.keyed_rows, 0) < 2 THEN 'too_few_rows'
         END AS reason,
         coalesce(mr.raw_rows, 0) AS rows
  FROM m LEFT JOIN validated v USING (archive_id)
         LEFT JOIN ranked r USING (member_id)
         LEFT JOIN mr USING (member_id)
) x WHERE reason IS NOT NULL
""",
    _MEMBER_ROWS,
)


def _is_tok(c: str) -> str:
    return f"(CASE WHEN {c} IS NOT NULL AND {c} IN ({_TOKENS}) THEN 1 ELSE 0 END)"


def _miss(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


_STREET_COLS = ("crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code, "
                "lsoa_name, crime_type, last_outcome_category, context")
_OUTCOME_COLS = ("crime_id, month, reported_by, falls_within, longitude, latitude, location, lsoa_code, "
                 "lsoa_name, outcome_type")


def _profile(table: str, cols: str, street: bool) -> str:
    toks = " + ".join(_is_tok(c.strip()) for c in cols.split(","))
    nocoord = f"count(*) FILTER (WHERE {_miss('longitude')} OR {_miss('latitude')})" if street else "0"
    return f"""
  SELECT member_id, count(*) AS raw_rows,
         count(*) FILTER (WHERE {_miss('crime_id')}) AS keyless_rows,
         {nocoord} AS no_coordinates,
         sum({toks}) AS token_fields,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table} t2
                                           WHERE t2.member_id = t.member_id)) AS repeated_rows
  FROM {table} t WHERE member_id IN (SELECT member_id FROM cur) GROUP BY member_id
"""


FILE_QUALITY_REPORT_SQL = _with(
    """
SELECT cur.member_id, cur.member_path, cur.kind,
       coalesce(p.raw_rows, 0) AS raw_rows, coalesce(p.keyless_rows, 0) AS keyless_rows,
       coalesce(p.no_coordinates, 0) AS no_coordinates, coalesce(p.token_fields, 0) AS token_fields,
       coalesce(p.repeated_rows, 0) AS repeated_rows
FROM cur LEFT JOIN prof p ON p.member_id = cur.member_id
""",
    "prof AS (" + _profile("street_records", _STREET_COLS, True)
    + " UNION ALL " + _profile("outcome_records", _OUTCOME_COLS, False) + ")",
)

REDELIVERY_DIFF_SQL = _with(
    f"""
SELECT member_path, crime_id,
       CASE WHEN lines_before = 0 THEN 'added' WHEN lines_after = 0 THEN 'removed' ELSE 'changed' END AS change,
       lines_before, lines_after
FROM (
  SELECT member_path, crime_id, sum(b) AS lines_before, sum(a) AS lines_after, bool_or(a <> b) AS differs
  FROM (
    SELECT vv.member_path, {_STREET_COLS},
           count(*) FILTER (WHERE vv.rn = 2) AS b, count(*) FILTER (WHERE vv.rn = 1) AS a
    FROM street_records s JOIN vv USING (member_id)
    GROUP BY ALL
  ) l GROUP BY member_path, crime_id
) x WHERE differs
""",
    "vv AS (SELECT member_id, member_path, rn FROM ranked WHERE kind = 'street' AND versions >= 2 AND rn <= 2)",
)

AUDIT_ROW_COUNTS_SQL = _with(
    """
SELECT 'places' AS stage, count(*) AS rows FROM places
UNION ALL SELECT 'outcomes', count(*) FROM outcomes
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'merged', count(*) FROM merged
"""
)

CHECK_PERCENT_SUM_SQL = _with(
    f"""
SELECT n.kpi, coalesce(s.groups, 0) AS groups, coalesce(s.sum_cases, 0) AS sum_cases, s.percent_sum,
       coalesce(s.percent_sum BETWEEN 99.5 AND 100.5, false) AS reference_passed,
       coalesce(s.groups, 0) = 0
         OR (coalesce(abs(s.percent_sum - 100) <= greatest(0.5, 0.005 * s.groups), false)
             AND coalesce(s.sum_cases, 0) = (SELECT count(*) FROM merged)) AS passed
FROM (VALUES ('crime_types_count'), ('crime_types_by_disctrict_count'), ('outcome_by_disctrict_count'),
             ('occurences_by_district'), ('outcomes_count')) n(kpi)
LEFT JOIN (SELECT kpi, count(*) AS groups, sum(cases) AS sum_cases, sum(percent) AS percent_sum
           FROM allk GROUP BY kpi) s USING (kpi)
""",
    """allk AS (
  SELECT kpi, cases, CAST((20000 * cases + total) // (2 * total) AS DOUBLE) / 100 AS percent
  FROM (
    SELECT 'crime_types_count' AS kpi, count(*) AS cases FROM merged GROUP BY crimeType
    UNION ALL SELECT 'crime_types_by_disctrict_count', count(*) FROM merged GROUP BY crimeType, districtName
    UNION ALL SELECT 'outcome_by_disctrict_count', count(*) FROM merged GROUP BY lastOutcome, districtName
    UNION ALL SELECT 'occurences_by_district', count(*) FROM merged GROUP BY districtName
    UNION ALL SELECT 'outcomes_count', count(*) FROM merged GROUP BY lastOutcome
  ) k CROSS JOIN (SELECT count(*) AS total FROM merged) t
)""",
)

DISTRICT_INCIDENTS_SQL = _with("SELECT * FROM merged WHERE districtName = 'Greyhaven Metropolitan Police'")

OUTCOME_SHARE_WITHIN_DISTRICT_SQL = _with(
    f"""
SELECT districtName, lastOutcome, cases, district_cases, {_pct('cases', 'district_cases')} AS percent
FROM (SELECT districtName, lastOutcome, count(*) AS cases,
             sum(count(*)) OVER (PARTITION BY districtName) AS district_cases
      FROM merged GROUP BY districtName, lastOutcome) g
"""
)

TOP_CRIME_TYPES_PER_DISTRICT_SQL = _with(
    """
SELECT districtName, rank, crimeType, cases FROM (
  SELECT districtName, crimeType, count(*) AS cases,
         CAST(row_number() OVER (PARTITION BY districtName ORDER BY count(*) DESC, crimeType ASC) AS INTEGER) AS rank
  FROM merged WHERE crimeType IS NOT NULL GROUP BY districtName, crimeType
) x WHERE rank <= 3
"""
)

OUTCOME_TYPE_COUNTS_SQL = _with("SELECT outcome_type, count(*) AS counted FROM outcomes GROUP BY ALL")
LAST_OUTCOME_CATEGORY_COUNTS_SQL = _with(
    "SELECT last_outcome_category, count(*) AS counted FROM places GROUP BY ALL"
)

_MULTIPLICITY = """
mult AS (
  SELECT p.crime_id, p.place_rows * greatest(coalesce(q.outcome_rows, 0), 1) AS counted,
         p.place_rows, coalesce(q.outcome_rows, 0) AS outcome_rows
  FROM (SELECT crime_id, count(*) AS place_rows FROM places GROUP BY ALL) p
  LEFT JOIN (SELECT crime_id, count(*) AS outcome_rows FROM outcomes GROUP BY ALL) q USING (crime_id)
)
"""

CRIME_ID_MULTIPLICITY_SQL = _with("SELECT * FROM mult", _MULTIPLICITY)
TOP_CRIME_IDS_BY_ROWS_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY counted DESC, crime_id ASC) AS INTEGER) AS rank,
       crime_id, counted, place_rows, outcome_rows
FROM mult ORDER BY counted DESC, crime_id ASC LIMIT 20
""",
    _MULTIPLICITY,
)

DUPLICATE_PLACE_ROWS_SQL = _with(
    """
SELECT crime_id, month, reported_by, longitude, latitude, crime_type, last_outcome_category, count(*) AS count
FROM places GROUP BY ALL HAVING count(*) > 1
"""
)

DUPLICATE_JOINED_ROWS_SQL = _with("SELECT *, count(*) AS count FROM joined GROUP BY ALL HAVING count(*) > 1")

MISSING_VALUE_COUNTS_SQL = _with(
    """
SELECT 'places' AS "table", c AS "column", m AS missing, (SELECT count(*) FROM places) AS rows FROM (
  SELECT 'crime_id' AS c, count(*) FILTER (WHERE crime_id IS NULL) AS m FROM places
  UNION ALL SELECT 'month', count(*) FILTER (WHERE month IS NULL) FROM places
  UNION ALL SELECT 'reported_by', count(*) FILTER (WHERE reported_by IS NULL) FROM places
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL) FROM places
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL) FROM places
  UNION ALL SELECT 'crime_type', count(*) FILTER (WHERE crime_type IS NULL) FROM places
  UNION ALL SELECT 'last_outcome_category', count(*) FILTER (WHERE last_outcome_category IS NULL) FROM places
) p
UNION ALL
SELECT 'outcomes', c, m, (SELECT count(*) FROM outcomes) FROM (
  SELECT 'crime_id' AS c, count(*) FILTER (WHERE crime_id IS NULL) AS m FROM outcomes
  UNION ALL SELECT 'outcome_type', count(*) FILTER (WHERE outcome_type IS NULL) FROM outcomes
) o
"""
)

INCIDENT_LOOKUP_SQL = _with(
    """
SELECT * FROM merged WHERE crimeId = (
  SELECT crimeId FROM merged GROUP BY crimeId ORDER BY count(*) DESC, crimeId ASC LIMIT 1)
"""
)

SAMPLE_MERGED_SQL = _with(
    """
SELECT * FROM merged
WHERE CAST(('0x' || substr(md5('140:' || crimeId), 1, 8)) AS UBIGINT) < 0.3 * 4294967296
"""
)

INVALID_MONTH_VALUES_SQL = _with(
    """
SELECT month, count(*) AS rows, coalesce(regexp_full_match(month, '[0-3]{4}-[0-9]{2}'), false) AS valid,
       count(*) FILTER (WHERE month IS DISTINCT FROM source_month) AS off_folder
FROM places GROUP BY month
"""
)

ORPHAN_OUTCOMES_SQL = _with(
    """
SELECT crime_id, count(*) AS rows, count(DISTINCT outcome_type) AS outcome_types,
       min(source_month) AS first_month, max(source_month) AS last_month
FROM outcomes WHERE crime_id NOT IN (SELECT crime_id FROM places) GROUP BY crime_id
"""
)

INCIDENTS_WITHOUT_OUTCOME_SQL = _with(
    """
SELECT crime_id, count(*) AS place_rows, count(DISTINCT reported_by) AS districts
FROM places WHERE crime_id NOT IN (SELECT crime_id FROM outcomes) GROUP BY crime_id
"""
)

INCIDENTS_WITH_MULTIPLE_OUTCOMES_SQL = _with(
    """
SELECT crime_id, count(DISTINCT outcome_type) AS outcome_types,
       list_sort(list(DISTINCT outcome_type) FILTER (WHERE outcome_type IS NOT NULL)) AS outcomes,
       count(*) AS outcome_rows
FROM outcomes WHERE crime_id IN (SELECT crime_id FROM places)
GROUP BY crime_id HAVING count(DISTINCT outcome_type) >= 2
"""
)

LATEST_OUTCOME_PER_INCIDENT_SQL = _with(
    """
SELECT crime_id, latest_month,
       min(outcome_type) FILTER (WHERE source_month = latest_month) AS outcome_type,
       count(DISTINCT outcome_type) FILTER (WHERE source_month = latest_month) AS tied,
       count(*) AS outcome_rows
FROM (SELECT *, max(source_month) OVER (PARTITION BY crime_id) AS latest_month FROM outcomes
      WHERE outcome_type IS NOT NULL AND crime_id IN (SELECT crime_id FROM places)) q
GROUP BY crime_id, latest_month
"""
)

OUTCOME_LAG_DISTRIBUTION_SQL = _with(
    """
SELECT CAST((CAST(substr(q.source_month, 1, 4) AS INTEGER) * 12 + CAST(substr(q.source_month, 6, 2) AS INTEGER))
          - (CAST(substr(i.m, 1, 4) AS INTEGER) * 12 + CAST(substr(i.m, 6, 2) AS INTEGER)) AS INTEGER) AS lag_months,
       count(*) AS outcomes
FROM outcomes q JOIN (
  SELECT crime_id, min(month) AS m FROM places WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY crime_id) i USING (crime_id)
GROUP BY 1
"""
)

REPEATED_INCIDENT_MONTHS_SQL = _with(
    """
SELECT crime_id, count(DISTINCT month) AS months, min(month) AS first_month, max(month) AS last_month,
       count(*) AS rows
FROM places GROUP BY crime_id HAVING count(DISTINCT month) >= 2
"""
)

SUSPECT_COORDINATES_SQL = _with(
    """
SELECT reported_by AS districtName, count(*) AS rows,
       count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) AS missing_coordinates,
       count(*) FILTER (WHERE longitude = 0) AS zero_longitude,
       count(*) FILTER (WHERE latitude = 0) AS zero_latitude
FROM places GROUP BY reported_by
"""
)

CATEGORY_SPELLING_VARIANTS_SQL = _with(
    """
SELECT "column", normal_form, variant, rows FROM (
  SELECT "column", variant, count(*) AS rows,
         lower(regexp_replace(variant, '^\\s+|\\s+$', '', 'g')) AS normal_form
  FROM (SELECT 'crime_type' AS "column", crime_type AS variant FROM places
        UNION ALL SELECT 'last_outcome_category', last_outcome_category FROM places
        UNION ALL SELECT 'outcome_type', outcome_type FROM outcomes) v
  WHERE variant IS NOT NULL GROUP BY ALL
) x
QUALIFY count(*) OVER (PARTITION BY "column", normal_form) >= 2
"""
)

DISTRICT_MONTH_COVERAGE_SQL = _with(
    """
SELECT reported_by AS districtName, min(source_month) AS first_month, max(source_month) AS last_month,
       count(DISTINCT source_month) AS months_present,
       (CAST(substr(max(source_month), 1, 4) AS INTEGER) * 12 + CAST(substr(max(source_month), 6, 2) AS INTEGER))
       - (CAST(substr(min(source_month), 1, 4) AS INTEGER) * 12 + CAST(substr(min(source_month), 6, 2) AS INTEGER))
       + 1 - count(DISTINCT source_month) AS months_missing,
       count(*) AS rows
FROM places GROUP BY reported_by
"""
)

MONTHLY_CRIME_TYPE_COUNTS_SQL = _with(
    "SELECT month, crime_type, count(*) AS rows, count(DISTINCT crime_id) AS incidents FROM places GROUP BY ALL"
)

GEO_GRID_COUNTS_SQL = _with(
    """
SELECT CAST(floor(CAST(CAST(longitude AS VARCHAR) AS DECIMAL(30, 15)) * 100) AS BIGINT) AS cell_x,
       CAST(floor(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(30, 15)) * 100) AS BIGINT) AS cell_y,
       count(*) AS rows, count(DISTINCT crime_id) AS incidents
FROM places WHERE longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY 1, 2
"""
)

DISTINCT_INCIDENTS_BY_DISTRICT_SQL = _with(
    "SELECT reported_by AS districtName, count(DISTINCT crime_id) AS incidents, count(*) AS rows "
    "FROM places GROUP BY reported_by"
)

STREAM_MONTHLY_DISTRICT_COUNTS_SQL = _with(
    "SELECT month, reported_by AS districtName, count(*) AS rows, count(DISTINCT crime_id) AS incidents "
    "FROM places GROUP BY month, reported_by"
)


def _kpi_crime_types_body() -> str:
    return f"""
SELECT crimeType, cases, {_pct('cases', 'total')} AS percent
FROM (SELECT crimeType, count(*) AS cases FROM merged GROUP BY crimeType) g
CROSS JOIN (SELECT count(*) AS total FROM merged) t
"""


# The crime-type statistic with and without the newest accepted archive. The
# "before" side shadows the two delivery views with copies lacking that archive.
KPI_DELTA_AFTER_REDELIVERY_SQL = f"""
WITH newest AS (
  WITH {STAGING_CTES.strip()}
  SELECT archive_id FROM acc ORDER BY received_at DESC, archive_id DESC LIMIT 1
),
before AS (
  WITH archives AS (SELECT * FROM main.archives WHERE archive_id NOT IN (SELECT archive_id FROM newest)),
       archive_members AS (
         SELECT * FROM main.archive_members WHERE archive_id NOT IN (SELECT archive_id FROM newest)),
       {STAGING_CTES.strip()}
  {_kpi_crime_types_body()}
),
after AS (
  WITH {STAGING_CTES.strip()}
  {_kpi_crime_types_body()}
)
SELECT coalesce(b.crimeType, a.crimeType) AS crimeType,
       coalesce(b.cases, 0) AS cases_before, coalesce(a.cases, 0) AS cases_after,
       coalesce(a.cases, 0) - coalesce(b.cases, 0) AS delta,
       coalesce(b.percent, 0.0) AS percent_before, coalesce(a.percent, 0.0) AS percent_after
FROM before b FULL OUTER JOIN after a ON b.crimeType IS NOT DISTINCT FROM a.crimeType
"""


KPI_MONTHLY_TREND_SQL = _with(
    f"""
SELECT month, crimeType, cases, month_cases, {_pct('cases', 'month_cases')} AS percent
FROM (SELECT month, crime_type AS crimeType, count(*) AS cases,
             sum(count(*)) OVER (PARTITION BY month) AS month_cases
      FROM (SELECT DISTINCT * FROM joined) d GROUP BY month, crime_type) g
"""
)


APPEND_DELIVERIES_SQL = _with(
    """
SELECT archive_id, member_id, member_path, kind,
       CASE WHEN lag(member_id) OVER w IS NULL THEN 'added' ELSE 'replaced' END AS action,
       coalesce(lag(stored) OVER w, 0) AS rows_before, stored AS rows_after
FROM sizes
WINDOW w AS (PARTITION BY member_path ORDER BY received_at, archive_id)
""",
    f"""
keyed AS (
  SELECT member_id, count(*) AS n
  FROM (SELECT member_id, crime_id FROM street_records UNION ALL SELECT member_id, crime_id FROM outcome_records) r
  WHERE {_clean('crime_id')} IS NOT NULL GROUP BY member_id
),
sizes AS (
  SELECT df.*, acc.received_at, CASE WHEN coalesce(n, 0) >= 2 THEN n ELSE 0 END AS stored
  FROM df JOIN acc USING (archive_id) LEFT JOIN keyed USING (member_id)
)
""",
)

OUTCOME_RESOLUTION_TIME_SQL = _with(
    """
SELECT crime_type, reported_by AS districtName, count(*) AS incidents, count(lag) AS resolved,
       avg(lag) AS mean_months, median(lag) AS median_months
FROM (SELECT DISTINCT crime_type, reported_by, crime_id FROM places) p LEFT JOIN lags USING (crime_id)
GROUP BY crime_type, reported_by
""",
    """
reported AS (
  SELECT crime_id, min(month) AS month FROM places
  WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY crime_id
),
resolutions AS (
  SELECT crime_id, min(source_month) AS month FROM outcomes
  WHERE regexp_full_match(source_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    AND (starts_with(outcome_type, 'Suspect charged') OR starts_with(outcome_type, 'Offender ')
         OR starts_with(outcome_type, 'Defendant ') OR outcome_type IN ('Local resolution', 'Court result unavailable'))
  GROUP BY crime_id
),
lags AS (
  SELECT crime_id, 12 * (left(s.month, 4)::INT - left(r.month, 4)::INT) + right(s.month, 2)::INT - right(r.month, 2)::INT AS lag
  FROM reported r JOIN resolutions s USING (crime_id)
)
""",
)

NEIGHBOURHOOD_PROFILE_SQL = _with(
    """
SELECT reported_by AS districtName, lsoa_code, lsoa_name, incidents, keyless,
       (SELECT crime_type FROM types t WHERE t.reported_by IS NOT DISTINCT FROM a.reported_by
          AND t.lsoa_code IS NOT DISTINCT FROM a.lsoa_code ORDER BY n DESC, crime_type LIMIT 1) AS top_crime_type,
       CASE WHEN lsoa_code IS NOT NULL THEN 1 + (
         SELECT count(*) FROM areas b WHERE b.reported_by IS NOT DISTINCT FROM a.reported_by
           AND b.lsoa_code IS NOT NULL AND b.incidents > a.incidents) END AS district_rank
FROM areas a
""",
    f"""
area_rows AS (
  SELECT {_clean('s.crime_id')} AS crime_id, {_clean('s.reported_by')} AS reported_by, {_clean('s.lsoa_code')} AS lsoa_code,
         {_clean('s.lsoa_name')} AS lsoa_name, {_clean('s.crime_type')} AS crime_type
  FROM street_records s JOIN cur ON s.member_id = cur.member_id AND cur.kind = 'street'
),
areas AS (
  SELECT reported_by, lsoa_code, min(lsoa_name) AS lsoa_name, count(*) - count(crime_id) AS keyless,
         count(*) - count(crime_id) + count(DISTINCT crime_id) AS incidents
  FROM area_rows GROUP BY reported_by, lsoa_code
),
types AS (
  SELECT reported_by, lsoa_code, crime_type, count(*) - count(crime_id) + count(DISTINCT crime_id) AS n
  FROM area_rows WHERE crime_type IS NOT NULL GROUP BY reported_by, lsoa_code, crime_type
)
""",
)

NEAR_REPEAT_PATTERNS_SQL = _with(
    """
SELECT crime_type, within_m, lag_months,
       count(*) FILTER (meters <= within_m AND lag = lag_months) AS pairs,
       count(*) FILTER (meters <= within_m) * count(*) FILTER (lag = lag_months)::DOUBLE / count(*) AS expected
FROM pairs, (VALUES (100), (200), (400)) w(within_m), (VALUES (0), (1), (2)) l(lag_months)
GROUP BY ALL
""",
    """
located AS (
  SELECT crime_type, crime_id, min({'month': month, 'lon': longitude, 'lat': latitude}) AS place FROM places
  WHERE crime_type IS NOT NULL AND regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')
    AND abs(longitude) <= 180 AND abs(latitude) <= 90
  GROUP BY ALL
),
spots AS (
  SELECT crime_type, crime_id, 12 * left(place.month, 4)::INT + right(place.month, 2)::INT AS month,
         radians(place.lon) AS lon, radians(place.lat) AS lat FROM located
),
pairs AS (
  SELECT a.crime_type, abs(a.month - b.month) AS lag,
         2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
           + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS meters
  FROM spots a JOIN spots b ON a.crime_type = b.crime_type AND a.crime_id < b.crime_id
)
""",
)

# The state after each arrival, then runs of arrivals that leave a row's number of copies alone.
INCIDENT_VERSIONS_SQL = _with(
    """
SELECT crime_id, month, reported_by, longitude, latitude, crime_type, last_outcome_category, source_month,
       copies, CAST(min(t) AS TIMESTAMP) AS valid_from,
       (SELECT CAST(min(m.t) AS TIMESTAMP) FROM moments m WHERE m.i = max(runs.i) + 1) AS valid_to
FROM runs
GROUP BY crime_id, month, reported_by, longitude, latitude, crime_type, last_outcome_category, source_month, copies, run
""",
    f"""
moments AS (SELECT t, row_number() OVER (ORDER BY t) AS i FROM (SELECT DISTINCT received_at AS t FROM acc)),
files_at AS (
  SELECT t, i, df.member_id, df.folder
  FROM moments JOIN acc ON acc.received_at <= t JOIN df USING (archive_id) WHERE kind = 'street'
  QUALIFY row_number() OVER (PARTITION BY t, member_path ORDER BY received_at DESC, archive_id DESC) = 1
),
keyed AS (SELECT member_id FROM street_records WHERE {_clean('crime_id')} IS NOT NULL GROUP BY member_id HAVING count(*) >= 2),
states AS (
  SELECT t, i, {_clean('crime_id')} AS crime_id, {_clean('month')} AS month, {_clean('reported_by')} AS reported_by,
         {_coord('longitude')} + 0.0 AS longitude, {_coord('latitude')} + 0.0 AS latitude,
         {_clean('crime_type')} AS crime_type, {_clean('last_outcome_category')} AS last_outcome_category, folder AS source_month,
         count(*) AS copies
  FROM files_at JOIN keyed USING (member_id) JOIN street_records USING (member_id)
  WHERE {_clean('crime_id')} IS NOT NULL GROUP BY ALL
),
runs AS (
  SELECT *, i - row_number() OVER (
    PARTITION BY crime_id, month, reported_by, longitude, latitude, crime_type, last_outcome_category, source_month, copies ORDER BY i) AS run
  FROM states
)
""",
)

CASE_PATHWAYS_SQL = f"""
WITH entries AS (
  SELECT DISTINCT {_clean('crime_id')} AS crime_id, {_clean('outcome_type')} AS outcome, outcome_date AS day FROM outcome_log
),
steps AS (
  SELECT outcome AS from_outcome, lead(outcome) OVER w AS to_outcome, lead(day) OVER w - day AS days
  FROM entries WHERE crime_id IS NOT NULL AND outcome IS NOT NULL AND day IS NOT NULL
  WINDOW w AS (PARTITION BY crime_id ORDER BY day, outcome)
)
SELECT from_outcome, to_outcome, count(*) AS steps,
       count(*) / (SELECT count(*) FROM steps s WHERE s.from_outcome = steps.from_outcome) AS share, median(days) AS median_days
FROM steps GROUP BY from_outcome, to_outcome
"""

ANNUAL_CRIME_RATES_SQL = _with(
    """
SELECT reported_by AS districtName, crime_type, year, incidents, residents,
       CASE WHEN residents > 0 THEN 1000.0 * incidents / residents END AS per_1000,
       CASE WHEN before > 0 THEN 100.0 * (incidents - before) / before END AS change_percent
FROM (
  SELECT p.*, y.year,
         (SELECT count(DISTINCT crime_id) FROM dated d WHERE d.reported_by IS NOT DISTINCT FROM p.reported_by
            AND d.crime_type IS NOT DISTINCT FROM p.crime_type AND d.year = y.year) AS incidents,
         (SELECT count(DISTINCT crime_id) FROM dated d WHERE d.reported_by IS NOT DISTINCT FROM p.reported_by
            AND d.crime_type IS NOT DISTINCT FROM p.crime_type AND d.year = y.year - 1) AS before,
         (SELECT CAST(sum(e.residents) AS BIGINT) FROM estimates e WHERE e.district_name = p.reported_by AND e.year = y.year) AS residents
  FROM (SELECT DISTINCT reported_by, crime_type FROM dated) p, (SELECT DISTINCT year FROM dated) y
) counted
""",
    """
dated AS (SELECT *, CAST(left(month, 4) AS INT) AS year FROM places WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
estimates AS (
  SELECT * FROM area_population
  QUALIFY row_number() OVER (PARTITION BY lsoa_code, year ORDER BY published_on DESC, estimate_id DESC) = 1
)
""",
)

# Every location against every edge of every beat.
BEAT_INCIDENTS_SQL = _with(
    """
SELECT beat_code, district_name, (SELECT count(DISTINCT crime_id) FROM held WHERE held.beat_code = current_beats.beat_code) AS incidents
FROM current_beats
UNION ALL
SELECT NULL, NULL, (SELECT count(DISTINCT crime_id) FROM places WHERE crime_id NOT IN (SELECT crime_id FROM held))
""",
    """
current_beats AS (SELECT * FROM beats QUALIFY row_number() OVER (PARTITION BY beat_code ORDER BY effective_from DESC, beat_id DESC) = 1),
corners AS (SELECT beat_code, boundary, unnest(range(1, len(boundary) + 1)) AS i FROM current_beats),
ends AS (SELECT beat_code, boundary[i] AS p, boundary[i % len(boundary) + 1] AS q FROM corners),
edges AS (
  SELECT beat_code, p.longitude AS x1, p.latitude AS y1, q.longitude AS x2, q.latitude AS y2 FROM ends
  WHERE beat_code NOT IN (SELECT beat_code FROM ends WHERE p.longitude IS NULL OR p.latitude IS NULL)
),
held AS (
  SELECT crime_id, beat_code FROM (SELECT DISTINCT crime_id, longitude, latitude FROM places) s
  JOIN edges ON (y1 > latitude) <> (y2 > latitude) AND x1 + (latitude - y1) * (x2 - x1) / (y2 - y1) > longitude
  GROUP BY crime_id, longitude, latitude, beat_code HAVING count(*) % 2 = 1
)
""",
)
