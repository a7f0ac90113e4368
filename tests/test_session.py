"""Shared folders: where intermediate tables go and when they are removed."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from shelflife import session


def fake_session(master: str, registered: str | None, configured: str | None):
    """A stand-in with only the calls that choose the folder."""
    folder = [registered]
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: folder[0],
                              setCheckpointDir=lambda path: folder.__setitem__(0, path))
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: configured or default))


def test_registered_folder_comes_first():
    assert session.checkpoint_root(fake_session("yarn", "/shared/a", "/shared/b")) == "/shared/a"
    assert session.checkpoint_root(fake_session("yarn", None, "/shared/b")) == "/shared/b"


def test_only_a_local_master_may_use_a_temporary_folder():
    assert session.checkpoint_root(fake_session("local[2]", None, None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            session.checkpoint_root(fake_session(master, None, None))


def test_stored_tables_are_removed_on_request(spark):
    stored = session.store_table(spark.range(5), "numbers")
    assert stored.count() == 5
    folder = session._work_dirs[-1][1].removeprefix("file:")
    assert os.path.isdir(folder)
    session.delete_work_dirs()
    assert not os.path.exists(folder)
