"""What tasks need in order to run on any executor, and to run again after one is lost."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

import pytest

from footfall.llm.shared_files import atomic_output
from footfall.llm.tokenizer import Encoder, resolve_vocabulary_path
from footfall.tasks import broadcast_by_value


def test_a_lost_attempt_leaves_no_file_and_a_repeated_one_replaces_it(tmp_path):
    address = f"file:{tmp_path}/shard"
    with pytest.raises(InterruptedError), atomic_output(address) as file:
        file.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with atomic_output(address) as file:
            file.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("[!.]*")] == [b"whole"]


def test_a_broadcast_encoder_works_where_the_package_is_not_installed(tmp_path):
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    shipped = broadcast_by_value(
        session, Encoder(resolve_vocabulary_path("byte_bpe_50k.json"), 0)
    )
    script = (
        "import pickle, sys, pyarrow; sys.modules['footfall'] = None; "
        "print(*pickle.load(sys.stdin.buffer).encode(pyarrow.array(['Hello world']))[0])"
    )
    ids = subprocess.check_output(
        [sys.executable, "-c", script], input=shipped, cwd=tmp_path, timeout=120
    )
    assert ids.split() == [b"15496", b"995", b"0"]
