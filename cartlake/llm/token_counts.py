"""Exact token counting with a finite-state transducer, without materializing the tokens."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartlake.llm.arrays import distinct, lengths_to_offsets
from cartlake.llm.tasks import encode_texts, map_text_batches, cache_per_worker
from cartlake.llm.tokenizer_files import read_definition
from cartlake.llm.transducer import START_STATE, Transducer, check_supported

# A worker resets its transducer above this limit, keeping memory use within about 200 MB.
MAX_TRANSITIONS = 650_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_length: int = 97
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes`` and token count ``n_tokens``.

    Counts match the ``tokenizers`` library with ``add_special_tokens=False``; a special token
    that appears literally in a text counts as one token. Texts are split into chunks of
    ``chunk_length`` characters regardless of word boundaries, and all chunks of a batch run
    through the transducer in lockstep. Each chunk yields a map from entry state to exit state and
    token count, and a parallel prefix scan composes each text's maps. No shuffle is needed. The
    chunk length does not affect the counts, but a prime length covers every phase of a long
    repeating pattern at once and so takes the fewest steps.

    Every input row produces one output row, even with a duplicate or null ``doc_id``. A null or
    empty text has zero bytes and zero tokens; invalid UTF-8 bytes are treated as U+FFFD.
    """
    definition = read_definition(tokenizer_path)
    check_supported(definition)
    get_transducer = cache_per_worker(docs.sparkSession, Transducer, definition)

    def count_batch(batch: pa.RecordBatch) -> dict:
        transducer = get_transducer()
        if transducer.n_transitions > MAX_TRANSITIONS:
            transducer.reset()
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": count_tokens_per_text(transducer, texts, chunk_length),
        }

    return map_text_batches(
        encode_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def count_tokens_per_text(
    transducer: Transducer, texts: list[str], chunk_length: int
) -> np.ndarray:
    """Return the number of tokens in each text."""
    # Pad each text's last chunk with spaces, which end the last word and add no tokens themselves.
    padded = [
        symbols + " " * (chunk_length - len(symbols) % chunk_length)
        for symbols in map(transducer.symbols, texts)
    ]
    chunk_offsets = lengths_to_offsets(
        np.array([len(symbols) // chunk_length for symbols in padded])
    )
    code_points = np.frombuffer(
        "".join(padded).encode("utf-32-le", "surrogatepass"), "<i4"
    )
    chunks = np.ascontiguousarray(code_points.reshape(-1, chunk_length).T)
    return _compose_state_maps(*_build_state_maps(transducer, chunks), chunk_offsets)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the state maps of all chunks as parallel arrays of entries, exits and token counts.

    Each column of ``chunks`` is one chunk. Entries and exits are packed as
    ``chunk_id << 32 | state``, so an exit is an entry of the next chunk. A map covers the start
    state and every state in which the previous chunk can end. A run from such a state stops
    early once it converges with the run from the start state, usually within a word.
    """
    chunk_length, n_chunks = chunks.shape
    states = np.full((chunk_length + 1, n_chunks), START_STATE, np.int64)
    emitted = np.zeros((chunk_length + 1, n_chunks), np.int32)
    for pos in range(chunk_length):
        states[pos + 1], n_tokens = transducer.step(states[pos], chunks[pos])
        emitted[pos + 1] = emitted[pos] + n_tokens
    entries = np.arange(n_chunks) << 32 | START_STATE
    exits = np.arange(1, n_chunks + 1) << 32 | states[-1]
    counts = emitted[-1].astype(np.int64)

    while (
        new_entries := _find_unmapped_exits(exits[exits >> 32 < n_chunks], entries)
    ).size:
        chunk_ids = new_entries >> 32
        run_states = new_entries & 0xFFFFFFFF
        run_counts = np.zeros(len(new_entries), np.int64)
        active = np.arange(len(new_entries))
        for pos in range(chunk_length):
            run_states[active], n_tokens = transducer.step(
                run_states[active], chunks[pos, chunk_ids[active]]
            )
            run_counts[active] += n_tokens
            has_converged = run_states[active] == states[pos + 1, chunk_ids[active]]
            converged = active[has_converged]
            active = active[~has_converged]
            run_states[converged] = states[-1, chunk_ids[converged]]
            run_counts[converged] += (
                emitted[-1, chunk_ids[converged]]
                - emitted[pos + 1, chunk_ids[converged]]
            )
            if not active.size:
                break
        entries = np.append(entries, new_entries)
        counts = np.append(counts, run_counts)
        exits = np.append(exits, chunk_ids + 1 << 32 | run_states)
    order = np.argsort(entries)
    return entries[order], exits[order], counts[order]


def _find_unmapped_exits(exits: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return np.setdiff1d(distinct(exits), entries, assume_unique=True)


def _compose_state_maps(
    entries: np.ndarray,
    exits: np.ndarray,
    counts: np.ndarray,
    chunk_offsets: np.ndarray,
) -> np.ndarray:
    """Compose each text's state maps by pointer jumping and return its token count.

    After round ``k``, every map spans ``2 ** k`` chunks.
    """
    sentinel = len(entries)
    successors = np.where(
        np.isin(exits >> 32, chunk_offsets), sentinel, np.searchsorted(entries, exits)
    )
    successors = np.append(successors, sentinel)
    counts = np.append(counts, 0)
    while (successors != sentinel).any():
        counts = counts + counts[successors]
        successors = successors[successors]
    return counts[np.searchsorted(entries, chunk_offsets[:-1] << 32 | START_STATE)]
