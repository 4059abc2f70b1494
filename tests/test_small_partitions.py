"""Check that task-side reads and writes of many small partitions match Spark's native I/O."""

import pyarrow.parquet as pq

from playmart.plans import lake
from playmart.schemas import SONG
from playmart.session import default_settings
from playmart.sources import small_partitions
from playmart.sources.sinks import overwrite
from tests.comparing import assert_rows, get_physical_plan
from tests.samples import make_dataframe, make_song_record, write_input_root

ARTISTS = [None, "007", "a/b=c", "50%25 +x", "[*?]{:}#^'\"\\", "a\tb\n", "..", "_x"]
SONGS = [
    (f"SO{n}", None, ARTISTS[n % 8], [None, 0, -5][n % 3], n / 2) for n in range(72)
]


def make_partitioned_songs(spark, rows):
    return make_dataframe(spark, SONG.toDDL(), rows).repartition(
        3, *lake.SONG_PARTITIONS
    )


def test_songs_table_uses_task_side_writes_and_listing(spark, tmp_path):
    input_root = write_input_root(tmp_path / "input", [make_song_record()])
    lake.load_songs(spark, input_root, str(tmp_path))
    [file] = (tmp_path / "songs/year=1999/artist_id=AR1").iterdir()
    assert pq.read_metadata(file).num_rows == 1
    assert (tmp_path / "songs/_SUCCESS").exists()
    assert "FileScan" not in get_physical_plan(
        lake.read_lake_table(spark, str(tmp_path), "songs")
    )


def test_native_and_task_side_io_are_interoperable(spark, tmp_path):
    partition_dirs = []
    for write_fn in overwrite, small_partitions.overwrite_small_partitions:
        root = tmp_path / write_fn.__name__
        with default_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
        ):
            write_fn(
                make_partitioned_songs(spark, SONGS),
                f"{root}/songs",
                lake.SONG_PARTITIONS,
            )
        assert_rows(
            spark.read.schema(SONG).parquet(f"{root}/songs").select(*SONG.names), SONGS
        )
        assert_rows(lake.read_lake_table(spark, str(root), "songs"), SONGS)
        partition_dirs.append(
            {path.relative_to(root) for path in root.glob("songs/*/*")}
        )
    assert partition_dirs[0] == partition_dirs[1]


def test_overwrite_replaces_all_existing_partitions(spark, tmp_path):
    for rows in SONGS, SONGS[:1], []:
        songs_df = make_partitioned_songs(spark, rows)
        path = f"{tmp_path}/songs"
        small_partitions.overwrite_small_partitions(
            songs_df, path, lake.SONG_PARTITIONS
        )
        assert_rows(lake.read_lake_table(spark, str(tmp_path), "songs"), rows)
