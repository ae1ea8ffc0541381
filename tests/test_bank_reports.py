"""Text reports and the regional outlook, on small rows with the expected result written out."""

from __future__ import annotations

import datetime as dt
from escrowcast.sources.tables import read_bank_reports


def test_text_report_keeps_every_character(spark, tmp_path):
    # Accounts made up for the test.
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "report.txt").write_text("\n".join([
        "Accounts of 2024",
        "\t".join(["No.", "account", "permit", "end", "sum", "opened", "address", "building", "exported"]),
        "\t".join(["1", "00000000000000000001", r"a\tb\\n\n\\\n", r"\N", "-0.1", "2024-01-31", "", ' "д. 1" ',
                   "2024-02-01 10:11:12.000013"]),
        "\t".join(["2", "00000000000000000002", r"\\N", "2025-01-01", r"\N", r"\N", " ", "", "2024-02-01 00:00:00"]),
    ]) + "\n")
    rows = sorted(tuple(r) for r in read_bank_reports(spark, str(tmp_path)).collect())
    assert rows == [
        ("00000000000000000001", "a\tb\\n\n\\\n", None, -0.1, dt.date(2024, 1, 31), "", ' "д. 1" ',
         dt.datetime(2024, 2, 1, 10, 11, 12, 13)),
        ("00000000000000000002", "\\N", dt.date(2025, 1, 1), None, None, " ", "", dt.datetime(2024, 2, 1)),
    ]
