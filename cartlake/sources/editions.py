"""Atomically replace whole outputs using numbered versions, called editions.

Each write goes to a new folder, which gets a success marker on completion::

    <output>/edition-000007/_SUCCESS

Readers use the latest complete edition. A rerun that fails, or does not pass its audit, therefore
leaves the previous edition in place, and in-flight queries on that edition can finish.

Editions can also be promoted manually: once an output has a *release*, readers use the edition
pinned by the latest release, regardless of later writes.
"""

from pyspark.sql import SparkSession

from cartlake.errors import IncompleteOutputError
from cartlake.sources import files

SUCCESS_MARKER = "_SUCCESS"
CATALOGUED_MARKER = "_CATALOGUED"
EDITION_PREFIX = "edition-"


def new_edition_path(spark: SparkSession, path: str) -> str:
    """Return the path for the next edition without creating it."""
    numbers = [int(folder.rsplit("-", 1)[1]) for folder in _list_editions(spark, path)]
    return f"{path}/{EDITION_PREFIX}{max(numbers, default=0) + 1:06d}"


def mark_complete(
    spark: SparkSession, folder: str, metadata: dict | None = None
) -> None:
    """Commit an edition by writing its success marker, which stores ``metadata``."""
    files.create_json(spark, f"{folder}/{SUCCESS_MARKER}", metadata or {})


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder directly contains a success marker."""
    return files.exists(spark, f"{folder}/{SUCCESS_MARKER}")


def read_edition_metadata(spark: SparkSession, folder: str) -> dict:
    """Read the metadata stored in the folder's success marker."""
    return files.read_json(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_catalogued(spark: SparkSession, folder: str) -> None:
    """Mark an edition as referenced by a catalog, so it is kept when the next one is published."""
    if not is_catalogued(spark, folder):
        files.create_json(spark, f"{folder}/{CATALOGUED_MARKER}", {})


def is_catalogued(spark: SparkSession, folder: str) -> bool:
    """Return whether a catalog may reference this edition."""
    return files.exists(spark, f"{folder}/{CATALOGUED_MARKER}")


def released_editions(spark: SparkSession, path: str) -> list[str]:
    """Return the edition pinned by the latest release, followed by its rollback targets."""
    releases = files.list_names(spark, f"{path}/_releases")
    latest_release = (
        files.read_json(spark, f"{path}/_releases/{releases[-1]}") if releases else {}
    )
    return [f"{path}/{name}" for name in latest_release.get("editions", ())]


def record_release(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Atomically make the first of ``folders`` the current edition. All must be complete."""
    if incomplete := [folder for folder in folders if not is_complete(spark, folder)]:
        raise IncompleteOutputError(
            f"{incomplete[0]} is missing, or its write did not finish"
        )
    release_number = len(files.list_names(spark, f"{path}/_releases")) + 1
    names = [folder.rsplit("/", 1)[1] for folder in folders]
    files.create_json(
        spark, f"{path}/_releases/{release_number:06d}.json", {"editions": names}
    )


def current_edition(spark: SparkSession, path: str, marked: bool = True) -> str:
    """Return the current edition's path, or raise :class:`IncompleteOutputError` if there is none.

    A plain folder without editions, as written by other jobs, is treated as a single edition. It
    also needs a success marker, unless ``marked`` is false.
    """
    editions = _list_editions(spark, path)
    if not editions and not marked:
        return path
    for folder in released_editions(spark, path)[:1] or reversed(editions or [path]):
        if is_complete(spark, folder):
            return folder
    raise IncompleteOutputError(f"{path} is missing, or its write did not finish")


def current_editions(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map each output name under ``parent`` to its latest complete edition, if it has one."""
    markers = files.glob(spark, parent, f"*/{EDITION_PREFIX}*/{SUCCESS_MARKER}")
    return {marker.split("/")[-3]: marker.rsplit("/", 1)[0] for marker in markers}


def superseded_editions(spark: SparkSession, path: str) -> list[str]:
    """List editions eligible for cleanup: those no reader, rollback or pending release needs."""
    editions = _list_editions(spark, path)
    released = released_editions(spark, path)
    latest = next(
        (folder for folder in reversed(editions) if is_complete(spark, folder)), ""
    )
    return [folder for folder in editions if folder < latest and folder not in released]


def _list_editions(spark: SparkSession, path: str) -> list[str]:
    return files.glob(spark, path, f"{EDITION_PREFIX}*")
