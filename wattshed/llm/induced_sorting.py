"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). Each pass processes whole blocks
of already filled slots, so that the per-suffix work is vectorized in NumPy.
"""

import numpy as np

_PENDING = -1


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = np.frombuffer(data, np.uint8)
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def permuted_lcp(data: bytes, sa: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length in bytes of its suffix and the previous one in suffix array ``sa``.

    If both suffixes are preceded by the same byte, the value is reducible: one less than at the previous position.
    Only irreducible values are computed by direct comparison, eight bytes at a time.
    """
    size = len(data)
    padded = np.frombuffer(data + bytes(8), np.uint8)
    words = np.ndarray(size + 1, "<u8", padded, strides=1)
    previous = np.full(size, size)
    previous[sa[1:]] = sa[:-1]
    is_irreducible = previous == 0
    is_irreducible[1:] |= padded[: max(size - 1, 0)] != padded[previous[1:] - 1]
    is_irreducible[:1] = True

    match_ends = np.zeros(size, np.int64)
    positions = np.flatnonzero(is_irreducible)
    left, right = positions, previous[positions]
    while len(positions):
        diff_bits = words[left] ^ words[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        step = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[positions] = left + step
        is_full_match = step == 8
        positions = positions[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text terminated by a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    sa = _induced_sort(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[sa[is_lms[sa]]]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() < len(names) - 1:
        lms_order = _sort_suffixes(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank, so that equal substrings share a name."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    unresolved = np.flatnonzero(~is_new)[1:]
    offset = 0
    while len(unresolved):
        differs = (
            text[starts[unresolved] + offset] != text[starts[unresolved - 1] + offset]
        )
        is_new[unresolved[differs]] = True
        offset += 1
        unresolved = unresolved[~differs & (lengths[unresolved] > offset)]
    ranks = np.cumsum(is_new)
    names = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    names[lms_order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes left to right, then S-type suffixes from those right to left."""
    bucket_sizes = np.bincount(text)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    bucket_ends = np.cumsum(bucket_sizes)
    sub_bucket_sizes = np.column_stack([bucket_sizes - s_counts, s_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    follows_s_type = np.append(False, is_s_type[:-1])
    follows_l_type = np.append(False, ~is_s_type[:-1])

    # Position 0 has no predecessor, so it serves as a placeholder for slots that induce nothing.
    sa = np.where(is_s_slot, 0, _PENDING)
    _place(sa, text, lms_positions, bucket_ends - s_counts)
    _induction_pass(sa, text, follows_l_type, bucket_ends - bucket_sizes)
    sa[1:][is_s_slot[1:]] = _PENDING
    reversed_sa = sa[::-1].copy()
    _induction_pass(reversed_sa, text, follows_s_type, len(text) - bucket_ends)
    return reversed_sa[::-1]


def _induction_pass(
    sa: np.ndarray,
    text: np.ndarray,
    should_induce: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    """Scan ``sa`` and insert the predecessor of each suffix flagged in ``should_induce`` at its bucket head."""
    start, lookahead = 0, 64
    while start < len(sa):
        block = sa[start : start + lookahead]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        _place(sa, text, block.compress(should_induce.take(block)) - 1, bucket_heads)
        start = start + len(block)
        lookahead = 4 * len(block) + 64


def _place(
    sa: np.ndarray, text: np.ndarray, suffixes: np.ndarray, bucket_heads: np.ndarray
) -> None:
    symbols = text.take(suffixes)
    sort_indices = symbols.argsort(kind="stable")
    symbols = symbols.take(sort_indices).astype(np.intp)
    slots = (
        bucket_heads.take(symbols)
        + np.arange(len(symbols))
        - symbols.searchsorted(symbols)
    )
    sa[slots] = suffixes.take(sort_indices)
    np.add.at(bucket_heads, symbols, 1)
