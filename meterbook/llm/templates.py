"""Extract sliding windows of symbols from text in two forms: verbatim words, and a template with typed slots.

In template form, "Tom walks 3 miles" and "Mary Ann walks 4.5 km" both become `<name> walks <number> <unit>`.
Both forms ignore case and punctuation. Each slot stores a hash of its original value for the consistency check.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterbook.llm.arrays import Lists, find_indices, concat_ranges, splitmix64
from meterbook.llm.words import Words, window_hashes, window_hashes_at

WORD, NAME, NUMBER, UNIT, PRONOUN, COMMON = range(6)

# English words with a predefined kind. Units are only recognized after a number. Common words often
# start a sentence, so they are never classified as names.
VOCABULARY = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
        thousand million billion dozen""",
    UNIT: """mm cm m km meter meters metre metres kilometer kilometers inch inches foot feet yard yards mile miles
        mph mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre
        litres gallon gallons cup cups second seconds minute minutes hour hours day days week weeks month months
        year years cent cents dollar dollars euro euros percent degree degrees""",
    PRONOUN: "he she him her his hers himself herself",
    COMMON: """a after an and at before but by each find for from how i if in it of on so that the then there
        they this to we what when where which who why with you""",
}
_KNOWN_WORDS = Words.of_letters(pa.array(VOCABULARY.values())).hashes()
_KNOWN_KINDS = np.append(np.repeat(list(VOCABULARY), _KNOWN_WORDS.sizes), WORD).astype(
    np.int8
)

WINDOW_COLUMNS = (
    "is_template boolean, key bigint, position bigint, first_word bigint, end_word bigint, "
    "is_whole boolean, opening_key bigint, kinds array<tinyint>, fillers array<bigint>, "
    "slots array<struct<place: bigint, words: array<bigint>, runs_on: boolean>>"
)


@dataclass(frozen=True)
class _SymbolizedTexts:
    """Texts encoded as symbols, each with a comparison hash, original value hash, kind and word boundaries.

    `runs_on` marks slots in which two words are separated by more than one delimiter, as in "Question: Al".
    """

    symbols: Lists
    fillers: np.ndarray
    kinds: np.ndarray
    word_bounds: np.ndarray
    runs_on: np.ndarray


def text_windows(
    texts: pa.Array,
    window_size: int,
    widths: Sequence[int] = (),
    key_filter: Callable | None = None,
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield verbatim and template windows as row indices into `texts` and their `WINDOW_COLUMNS`.

    With `key_filter`, yield the windows of all `widths` whose key and prefix key both pass the filter. The prefix key
    (`opening_key`) is the hash of the first `window_size` symbols. Without a filter, yield every window of
    `window_size` symbols, plus each full text.
    """
    verbatim, template = _symbolize_texts(texts)
    for form in (verbatim, template):
        values = form.symbols.values
        bounds = form.symbols.bounds
        spans = (
            _candidate_spans(values, window_size, widths, key_filter)
            if key_filter
            else _all_spans(form.symbols, window_size)
        )
        for starts, sizes in spans:
            rows = np.searchsorted(bounds, starts, side="right") - 1
            in_bounds = starts + sizes <= bounds[rows + 1]
            starts = starts[in_bounds]
            sizes = sizes[in_bounds]
            rows = rows[in_bounds]
            symbol_indices = concat_ranges(starts, sizes)
            word_offsets = verbatim.symbols.bounds[rows]
            columns = {
                "is_template": np.full(len(starts), form is template),
                "key": window_hashes_at(values, starts, sizes).view(np.int64),
                "position": starts - bounds[rows],
                "first_word": form.word_bounds[starts] - word_offsets,
                "end_word": form.word_bounds[starts + sizes] - word_offsets,
                "is_whole": sizes == form.symbols.sizes[rows],
                "opening_key": window_hashes_at(
                    values, starts, np.minimum(sizes, window_size)
                ).view(np.int64),
                "kinds": Lists.of_sizes(form.kinds[symbol_indices], sizes).to_arrow(),
                "fillers": Lists.of_sizes(
                    form.fillers[symbol_indices], sizes
                ).to_arrow(),
                "slots": _extract_slots(
                    form,
                    verbatim.symbols.values,
                    Lists.of_sizes(symbol_indices, sizes),
                    starts,
                ),
            }
            yield rows, columns


def _all_spans(
    symbols: Lists, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(symbols.values)), np.full(len(symbols.values), window_size)
    needs_full_span = ~np.isin(symbols.sizes, (0, window_size))
    yield symbols.bounds[:-1][needs_full_span], symbols.sizes[needs_full_span]


def _candidate_spans(
    symbols: np.ndarray, window_size: int, widths: Sequence[int], key_filter: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and sizes of spans that pass `key_filter`. Widths above `window_size` share one prefix scan."""
    prefix_widths = {min(width, window_size) for width in widths}
    prefix_starts = {
        width: np.flatnonzero(key_filter(window_hashes(symbols, width)))
        for width in prefix_widths
    }
    for width in widths:
        starts = prefix_starts[min(width, window_size)]
        if width > window_size:
            starts = starts[starts + width <= len(symbols)]
            starts = starts[
                key_filter(
                    window_hashes_at(symbols, starts, np.full(len(starts), width))
                )
            ]
        yield starts, np.full(len(starts), width)


def _extract_slots(
    form: _SymbolizedTexts,
    word_hashes: np.ndarray,
    symbol_indices: Lists,
    starts: np.ndarray,
) -> pa.ListArray:
    """Return the name, number and unit slots of each window, with their positions in the window."""
    slots = symbol_indices.where(
        np.isin(form.kinds[symbol_indices.values], (NAME, NUMBER, UNIT))
    )
    word_starts = form.word_bounds[slots.values]
    sizes = form.word_bounds[slots.values + 1] - word_starts
    fields = {
        "place": slots.values - starts[slots.rows],
        "words": Lists.of_sizes(
            word_hashes[concat_ranges(word_starts, sizes)], sizes
        ).to_arrow(),
        "runs_on": form.runs_on[slots.values],
    }
    slot_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(slots.bounds, pa.int32()), slot_structs)


def _symbolize_texts(texts: pa.Array) -> tuple[_SymbolizedTexts, _SymbolizedTexts]:
    original = Words.of_letters_and_digits(texts)
    lowercased = Words.of_letters_and_digits(pc.utf8_lower(texts))
    word_hashes = lowercased.hashes()
    kinds = _classify_words(original, lowercased, word_hashes)
    verbatim = _SymbolizedTexts(
        word_hashes,
        word_hashes.values,
        np.zeros_like(kinds),
        np.arange(len(kinds) + 1),
        np.zeros(len(kinds), bool),
    )

    # Merge adjacent words of the same slot kind, such as "Mary Ann" or "4.5", into a single slot.
    is_symbol_start = np.ones(len(kinds) + 1, bool)
    is_symbol_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1])
    is_symbol_start[word_hashes.bounds] = True
    word_bounds = np.flatnonzero(is_symbol_start)
    fillers = word_hashes.values[word_bounds[:-1]]
    kinds = kinds[word_bounds[:-1]]
    symbols = fillers.copy()
    slots = np.flatnonzero(kinds)
    symbols[slots] = splitmix64(kinds[slots].astype(np.uint64))
    sizes = word_bounds[slots + 1] - word_bounds[slots]
    positional_hashes = splitmix64(
        word_hashes.values[concat_ranges(word_bounds[slots], sizes)]
        + concat_ranges(0, sizes).view(np.uint64)
    )
    fillers[slots] = Lists.of_sizes(positional_hashes, sizes).sums()

    follows_long_gap = np.zeros(len(word_hashes.values), bool)
    follows_long_gap[1:] = np.diff(lowercased.starts) - lowercased.lengths[:-1] > 1
    runs_on = (
        Lists(word_hashes.values, word_bounds)
        .where(follows_long_gap & ~is_symbol_start[:-1])
        .sizes
        > 0
    )
    symbols_by_text = Lists(symbols, np.searchsorted(word_bounds, word_hashes.bounds))
    return verbatim, _SymbolizedTexts(
        symbols_by_text, fillers, kinds, word_bounds, runs_on
    )


def _classify_words(
    original: Words, lowercased: Words, word_hashes: Lists
) -> np.ndarray:
    """Classify words by `VOCABULARY`, falling back to number for a leading digit and name for a leading capital."""
    kinds = _KNOWN_KINDS[find_indices(_KNOWN_WORDS.values, word_hashes.values)]
    prefix_bytes = lowercased.bytes_at(lowercased.starts, 2)
    first_byte = prefix_bytes.astype(np.uint8)
    kinds[(first_byte >= ord("0")) & (first_byte <= ord("9"))] = NUMBER
    follows_number = np.concatenate([[False], kinds == NUMBER])
    follows_number[word_hashes.bounds] = False
    kinds[(kinds == UNIT) & ~follows_number[:-1]] = WORD
    kinds[(kinds == WORD) & (original.bytes_at(original.starts, 2) != prefix_bytes)] = (
        NAME
    )
    kinds[kinds == COMMON] = WORD
    return kinds
