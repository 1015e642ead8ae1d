import pytest

from tallyweir.llm.byte_bpe import ByteBpe
from tallyweir.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
