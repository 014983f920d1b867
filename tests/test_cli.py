"""Tests for the command-line interface."""

import pytest

from playfactor import cli
from playfactor.sources.models import load_model


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert (
        exc_info.value.code == 0 and f"playfactor {command}" in capsys.readouterr().out
    )


def test_train_accepts_stream_counts_output(spark, odd, tmp_path):
    cli.main(["stream-counts", odd.path("listens"), f"{tmp_path}/stream"])
    cli.main(
        ["train", f"{tmp_path}/stream/counts", f"{tmp_path}/model", "--iterations", "1"]
    )
    assert (
        load_model(spark, f"{tmp_path}/model")
        .users.filter("user_id = 'newcomer'")
        .count()
        == 1
    )
