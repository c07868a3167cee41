"""The job that repairs quarantined lines and rates them with the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import cleaning, repairs, scoring
from courtrate.plans.joins import write_intermediate
from courtrate.plans.oracle_sql import BASE_CTES, RATED_CTES, judged_cte, parsed_cte, with_ctes
from courtrate.plans.panel import Panel
from courtrate.sources.sinks import replace_tables

JOINT_TABLE = "player_with_repairs"
QUARANTINE_TABLE = "rejects_unrepaired"


def repair_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected lines where their true values are known, and rate them with the accepted rows.

    Table ``player_with_repairs`` holds the joint ratings; ``player`` stays as it is.
    Lines that no repair makes readable stay in quarantine, in table ``rejects_unrepaired``.
    """
    panel = Panel.of(spark, data_dir)
    lines = write_intermediate(repairs.repair_lines(panel.rejects, panel.parsed), "repaired-lines")
    readable = write_intermediate(cleaning.parse_lines(lines), "repaired-rows")
    rated = scoring.rate_seasons(panel.parsed.unionByName(readable), panel.categories)
    replace_tables(
        {JOINT_TABLE: rated, QUARANTINE_TABLE: panel.rejects.join(readable.select("line_id"), "line_id", "left_anti")}
    )

    ratings = spark.table(JOINT_TABLE).select("line_id", "nTOT")
    values = readable.select("line_id", "name", "age", "PTS", F.lit(True).alias("repaired")).join(ratings, "line_id")
    repaired = F.coalesce("repaired", F.lit(False))
    return lines.join(values, "line_id", "left").select(
        "line_id",
        "league",
        "year",
        repaired.alias("repaired"),
        F.when(repaired, F.col("repairs")).otherwise(F.array().cast("array<string>")).alias("repairs"),
        "name",
        "age",
        "PTS",
        "nTOT",
    )


REPAIR_REJECTED_LINES_SQL = with_ctes(
    BASE_CTES,
    """
born AS (
  SELECT league, name, min(year - age) AS born FROM parsed WHERE age >= 1
  GROUP BY ALL HAVING min(year - age) = max(year - age)
)""",
    """
turned AS (
  SELECT line_id, league, year, line, string_split(replace(new_line, '"', ''), ',') AS f, new_line <> line AS turned
  FROM (SELECT *, CASE WHEN regexp_matches(line, '^[^,]*,[^,]*,"[^",]*,[^",]*",')
      THEN regexp_extract(line, '^([^,]*,[^,]*,)', 1) || trim(split_part(split_part(line, '"', 2), ',', 2)) || ' ' ||
        trim(split_part(split_part(line, '"', 2), ',', 1)) || substr(line, length(regexp_extract(line, '^[^"]*"[^"]*"')) + 1)
      ELSE line END AS new_line
    FROM judged WHERE bad IS NOT NULL)
)""",
    """
known AS (
  SELECT t.*,
    CASE WHEN NOT regexp_full_match(trim(f[5]), '[+-]?[0-9]+') THEN CAST(t.year - b.born AS VARCHAR) END AS new_age,
    CASE WHEN trim(f[31]) = '' THEN CAST(2 * TRY_CAST(f[10] AS DECIMAL(18, 6)) + TRY_CAST(f[20] AS DECIMAL(18, 6))
      + TRY_CAST(f[13] AS DECIMAL(18, 6)) AS VARCHAR) END AS new_points
  FROM turned t LEFT JOIN born b ON b.league = t.league AND b.name = t.f[3]
)""",
    """
mended AS (
  SELECT line_id, league, year, array_to_string(CASE WHEN len(f) < 31 THEN f ELSE
      f[1:4] || [coalesce(new_age, f[5])] || f[6:30] || [coalesce(new_points, f[31])] || f[32:] END, ',') AS line,
    list_filter([CASE WHEN turned THEN 'name' END, CASE WHEN new_age IS NOT NULL THEN 'age' END,
      CASE WHEN new_points IS NOT NULL THEN 'PTS' END], lambda x: x IS NOT NULL) AS repairs
  FROM known
)""",
    judged_cte("judged_again", "mended"),
    parsed_cte("readable", "judged_again"),
    "joint AS (SELECT * FROM parsed UNION ALL SELECT * FROM readable)",
    f"""
ratings AS (
  {with_ctes("parsed AS (SELECT * FROM joint)", RATED_CTES)} SELECT line_id, nTOT FROM rated
)""",
) + """
SELECT m.line_id, m.league, m.year, r.line_id IS NOT NULL AS repaired,
  CASE WHEN r.line_id IS NOT NULL THEN m.repairs ELSE [] END AS repairs, r.name, r.age, r.PTS, nTOT
FROM mended m LEFT JOIN readable r USING (line_id) LEFT JOIN ratings n ON n.line_id = r.line_id
"""
