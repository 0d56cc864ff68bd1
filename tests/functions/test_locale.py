import os
import subprocess
import sys
from pathlib import Path


def test_payload_parsing_works_with_ascii_jvm_encoding():
    payload_tests = Path(__file__).with_name("test_payload.py")
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "pytest",
            "-q",
            "-p",
            "no:cacheprovider",
            str(payload_tests),
        ],
        env={**os.environ, "JAVA_TOOL_OPTIONS": "-Dfile.encoding=US-ASCII"},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stdout
