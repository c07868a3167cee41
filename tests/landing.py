"""Build landing folders for tests: real test tables split into arrival batches, or invented leagues."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from courtrate.schema import RAW_HEADER


def split_landing(source_dir: str, target_dir: str, batches: int = 4, late_share: float = 0.1) -> None:
    """Write ``season_files`` in ``batches`` files by delivery time, plus a last file of late arrivals.

    The late file holds the oldest deliveries, so they reach the stream after
    newer ones.  All lines are landed up front in one file.
    """
    os.makedirs(target_dir, exist_ok=True)
    files = pq.read_table(os.path.join(source_dir, "season_files.parquet"))
    files = files.sort_by([("delivered_at", "ascending"), ("delivery_id", "ascending")])
    n = files.num_rows
    late = max(1, int(n * late_share))
    late_part, rest = files.slice(0, late), files.slice(late)
    step = max(1, -(-rest.num_rows // batches))
    pq.write_table(pq.read_table(os.path.join(source_dir, "season_lines.parquet")),
                   os.path.join(target_dir, "season_lines.parquet"))
    k = 0
    for start in range(0, rest.num_rows, step):
        pq.write_table(rest.slice(start, step), os.path.join(target_dir, f"season_files-{k:04d}.parquet"))
        k += 1
    pq.write_table(late_part, os.path.join(target_dir, f"season_files-{k:04d}.parquet"))
    cats = os.path.join(source_dir, "rating_categories.parquet")
    if os.path.exists(cats):
        pq.write_table(pq.read_table(cats), os.path.join(target_dir, "rating_categories.parquet"))


CATEGORIES = pa.table(
    {
        "category": ["FG", "FT", "3P", "TRB", "AST", "STL", "BLK", "TOV", "PTS"],
        "ordinal": pa.array(range(1, 10), pa.int32()),
        "stat_column": ["FGP", "FTP", "3P", "TRB", "AST", "STL", "BLK", "TOV", "PTS"],
        "weight_column": ["FGA", "FTA", None, None, None, None, None, None, None],
        "sign": pa.array([1, 1, 1, 1, 1, 1, 1, -1, 1], pa.int32()),
    }
)


def write_league(target_dir: str, seasons: dict, league: str = "GLD", extra_files=()) -> None:
    """Write an invented league as landing tables.

    ``seasons`` maps a year to its data lines.  Each file starts with a blank
    line and the header, and repeats the header after the second data line.
    ``extra_files`` adds (file_name, delivered_at, lines) deliveries as given.
    """
    os.makedirs(target_dir, exist_ok=True)
    deliveries = []
    for i, (year, data) in enumerate(sorted(seasons.items())):
        body = ["", RAW_HEADER] + list(data[:2]) + [RAW_HEADER] + list(data[2:])
        name = f"leagues_{league}_{year}_per_game_per_game.csv"
        deliveries.append((name, f"2020-01-{i + 1:02d}T00:00:00", body))
    deliveries += list(extra_files)
    write_deliveries(target_dir, deliveries, league)


def write_deliveries(target_dir: str, deliveries, league: str) -> None:
    import datetime as dt

    f_rows, l_rows = [], []
    line_id = 1
    for i, (name, at, body) in enumerate(deliveries):
        delivery_id = 1000 + i
        f_rows.append((delivery_id, name, league, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc),
                       len("\n".join(body).encode()), len(body), "test"))
        for no, text in enumerate(body, start=1):
            l_rows.append((line_id, delivery_id, league, no, text))
            line_id += 1
    files = pa.table(
        {
            "delivery_id": pa.array([r[0] for r in f_rows], pa.int64()),
            "file_name": [r[1] for r in f_rows],
            "league": [r[2] for r in f_rows],
            "delivered_at": pa.array([r[3] for r in f_rows], pa.timestamp("us", tz="UTC")),
            "size_bytes": pa.array([r[4] for r in f_rows], pa.int64()),
            "expected_lines": pa.array([r[5] for r in f_rows], pa.int32()),
            "uploader": [r[6] for r in f_rows],
        }
    )
    lines = pa.table(
        {
            "line_id": pa.array([r[0] for r in l_rows], pa.int64()),
            "delivery_id": pa.array([r[1] for r in l_rows], pa.int64()),
            "league": [r[2] for r in l_rows],
            "line_no": pa.array([r[3] for r in l_rows], pa.int32()),
            "line": [r[4] for r in l_rows],
        }
    )
    pq.write_table(files, os.path.join(target_dir, "season_files.parquet"))
    pq.write_table(lines, os.path.join(target_dir, "season_lines.parquet"))
    pq.write_table(CATEGORIES, os.path.join(target_dir, "rating_categories.parquet"))



