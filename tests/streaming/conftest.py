from pathlib import Path

import pytest


@pytest.fixture
def lose_last_commit(target):
    """Return a function that simulates a crash between writing and committing the last batch."""

    def delete_last_commit():
        (commits_dir,) = Path(target).glob("checkpoints/*/commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    return delete_last_commit
