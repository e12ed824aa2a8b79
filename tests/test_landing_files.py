"""Landed files read back the same from both folder layouts, levels kept as text.

The lines below are made up for the test.
"""

import os

from quakelake.sources import landing_files


def test_bare_and_keyed_layouts(spark, tmp_path):
    bare = tmp_path / "bare"
    (bare / "2026" / "04" / "07" / "08").mkdir(parents=True)
    (bare / "2026" / "04" / "07" / "08" / "stream-1").write_text('{"generated": 1}\n{"generated": 2}\n')
    rows = landing_files.read_bare(spark, str(bare)).collect()
    assert sorted(r.line for r in rows) == ['{"generated": 1}', '{"generated": 2}']
    assert {(r.partition_0, r.partition_1, r.partition_2, r.partition_3) for r in rows} == {("2026", "04", "07", "08")}

    keyed = tmp_path / "keyed" / "partition_0=2026" / "partition_1=04" / "partition_2=07" / "partition_3=08"
    keyed.mkdir(parents=True)
    (keyed / "part-0.txt").write_text('{"generated": 3}\n')
    rows = landing_files.read_keyed(spark, str(tmp_path / "keyed")).collect()
    assert [(r.line, r.partition_1, r.partition_3) for r in rows] == [('{"generated": 3}', "04", "08")]
    assert os.path.basename(rows[0].file_path) == "part-0.txt"
