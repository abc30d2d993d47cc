"""Commands that run until they are stopped or that copy topics, called as from a shell."""

import json
import os
import signal
import threading
import time

import pytest

from eventloom import cli


def test_erase_and_refuse_to_overwrite(spark, small_root, scratch, capsys):
    with open(f"{scratch}/people", "w", encoding="utf-8") as f:
        f.write("lobby.player@venue.example.org\n\n")
    args = ["erase", "--tables", small_root, "--addresses", f"{scratch}/people", "--out", f"{scratch}/out"]
    assert cli.main(args) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["user_genres"] > 0
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        cli.main(args)
