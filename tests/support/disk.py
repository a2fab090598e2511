"""Filesystem helpers for inspecting job output and writing landing files."""

from pathlib import Path


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def write_landing_csv(
    landing_dir: str, dataset: str, slice_label: str, file_id: int, *lines: str
) -> Path:
    """Write a CSV file to a landing directory and return its path."""
    path = Path(landing_dir, dataset, slice_label, f"{dataset}_{file_id:06d}.csv")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return path
