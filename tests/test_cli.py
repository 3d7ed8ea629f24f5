import pytest

from fraudsieve import cli


def test_invalid_input_exits_with_message_and_no_traceback(spark, odd_dir, capsys):
    assert cli.main(["split_summary", odd_dir, "--test-share", "20"]) == 1
    assert (
        "split_summary: The test share must lie between 0 and 1"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize("command", [[], *([name] for name in cli.JOBS)], ids=str)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: fraudsieve" in capsys.readouterr().out
