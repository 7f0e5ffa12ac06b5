import pytest

from shelfrank.llm.task_files import create_file
from tests.helpers import Stopped


def test_failed_write_removes_temp_file_and_preserves_committed_file(tmp_path):
    target = tmp_path / "part"
    with create_file(target.as_uri()) as stream:
        stream.write(b"whole")
    with pytest.raises(Stopped), create_file(target.as_uri()) as stream:
        stream.write(b"half")
        raise Stopped
    assert [*tmp_path.iterdir()] == [target] and target.read_bytes() == b"whole"
