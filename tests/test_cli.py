"""The command-line entry lists and validates job names."""

from __future__ import annotations

import pytest

from stationlens import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "dry_streaks" in listed and "weather_report" in listed and "wind_climate" in listed
    assert listed == sorted(listed)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", "--root", "/nowhere"])
