"""Column functions: ``Column -> Column`` building blocks, all native Spark SQL."""

from pairlab.functions.features import (
    NEGATION_WORDS,
    edit_distance,
    has_negation,
    length_diff_abs,
    length_diff_signed,
    length_ratio,
    negation_mismatch,
    overlap_dice,
    overlap_jaccard_bag,
    overlap_jaccard_set,
    text_length,
    token_overlap,
)
from pairlab.functions.labels import (
    NLI_CLASSES,
    class_probability,
    decode_nli_label,
    encode_binary_label,
    encode_nli_label,
    keyed_fold,
    keyed_unit,
)
from pairlab.functions.text import (
    EMPTY_QUESTION,
    EMPTY_SENTENCE,
    ENGLISH_STOP_WORDS,
    clean_letters,
    clean_punctuation,
    combine_text,
    fill_empty_text,
    ngrams,
    remove_stopwords,
    tokenize,
)

__all__ = [
    "NEGATION_WORDS", "NLI_CLASSES", "EMPTY_QUESTION", "EMPTY_SENTENCE", "ENGLISH_STOP_WORDS",
    "clean_letters", "clean_punctuation", "combine_text", "fill_empty_text", "ngrams",
    "remove_stopwords", "tokenize", "edit_distance", "has_negation", "length_diff_abs",
    "length_diff_signed", "length_ratio", "negation_mismatch", "overlap_dice",
    "overlap_jaccard_bag", "overlap_jaccard_set", "text_length", "token_overlap",
    "class_probability", "decode_nli_label", "encode_binary_label", "encode_nli_label",
    "keyed_fold", "keyed_unit",
]
