"""Text helpers: tokens, stop words, Porter stemming and rule-based sentiment.

Tokenising, stop-word removal and sentiment scoring are native array
expressions evaluated row by row inside generated code.  Stemming is the one
step with real per-word logic; it runs as an Arrow-batched pandas UDF that
stems each distinct token of a batch once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# A word token: a maximal run of ASCII letters, digits and the apostrophe.
TOKEN_PATTERN = "[a-zA-Z0-9']+"
# A term for counting: a maximal run of two or more word characters.
TERM_PATTERN = r"\w\w+"

# The common 179-word English stop-word list (NLTK's English list), in its usual order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours yourself yourselves "
    "he him his himself she she's her hers herself it it's its itself they them their theirs themselves "
    "what which who whom this that that'll these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both each few more most other "
    "some such no nor not only own same so than too very s t can will just don don't should should've "
    "now d ll m o re ve y ain aren aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn "
    "hasn't haven haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't shouldn "
    "shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()


def tokenize(text: Column) -> Column:
    """Tokens in order, case kept; NULL or empty text gives an empty list."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def remove_stopwords(tokens: Column, words=ENGLISH_STOP_WORDS) -> Column:
    """Lower-case each token and drop those in ``words``; order kept."""
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(F.transform(tokens, F.lower), lambda t: ~F.array_contains(stop, t))


def terms(tokens: Column) -> Column:
    """Tokens joined by spaces and re-split into lower-case runs of two or more
    word characters, so apostrophes split a token and single characters vanish."""
    return F.regexp_extract_all(F.lower(F.array_join(tokens, " ")), F.lit(TERM_PATTERN), 0)


# --- Porter (1980) suffix stripping ------------------------------------------

_VOWELS = set("aeiou")


def _cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in _VOWELS:
        return False
    if ch == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _measure(stem: str) -> int:
    """Number of VC sequences in [C](VC)^m[V]."""
    m, i, n = 0, 0, len(stem)
    while i < n and _cons(stem, i):
        i += 1
    while i < n:
        while i < n and not _cons(stem, i):
            i += 1
        if i >= n:
            break
        while i < n and _cons(stem, i):
            i += 1
        m += 1
    return m


def _has_vowel(stem: str) -> bool:
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _cons(w, n - 3) and not _cons(w, n - 2) and _cons(w, n - 1)
            and w[-1] not in "wxy")


# Suffix rules of steps 2, 3 and 4 as published: (suffix, replacement).
_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
          ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
          ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
          ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"), ("ful", ""),
          ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion", "ou",
          "ism", "ate", "iti", "ous", "ive", "ize"]


def _replace_longest(w: str, rules, min_m: int) -> str:
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            return stem + repl if _measure(stem) > min_m else w
    return w


def porter_stem(word: str) -> str:
    """Stem one lower-case word with the 1980 algorithm."""
    w = word
    # step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]
    # step 1b
    extra = False
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(w[:-2]):
        w, extra = w[:-2], True
    elif w.endswith("ing") and _has_vowel(w[:-3]):
        w, extra = w[:-3], True
    if extra:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double_cons(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(w) == 1 and _cvc(w):
            w += "e"
    # step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 2 and 3
    w = _replace_longest(w, _STEP2, 0)
    w = _replace_longest(w, _STEP3, 0)
    # step 4
    for suffix in sorted(_STEP4, key=len, reverse=True):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if _measure(stem) > 1 and (suffix != "ion" or stem.endswith(("s", "t"))):
                w = stem
            break
    # step 5a
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    # step 5b
    if _measure(w) > 1 and _double_cons(w) and w.endswith("l"):
        w = w[:-1]
    return w


@F.pandas_udf(ArrayType(StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Stem every token; each distinct token of the Arrow batch is stemmed once."""
    cache: dict[str, str] = {}

    def stem_list(items):
        if items is None:
            return None
        out = []
        for t in items:
            s = cache.get(t)
            if s is None:
                s = cache[t] = porter_stem(t)
            out.append(s)
        return out

    return tokens.apply(stem_list)


# --- rule-based sentiment -----------------------------------------------------

# Our own small valence lexicon (word: valence on a -4..4 scale); callers may pass their own.
DEFAULT_LEXICON = {
    "great": 3.1, "good": 1.9, "excellent": 3.2, "amazing": 2.8, "love": 3.2, "friendly": 2.2,
    "helpful": 1.8, "smooth": 1.4, "clean": 1.7, "comfortable": 1.6, "happy": 2.7, "nice": 1.8,
    "wonderful": 2.7, "best": 3.2, "perfect": 2.7, "pleasant": 2.3, "recommend": 1.5, "fine": 0.8,
    "bad": -2.5, "worst": -3.1, "delayed": -1.2, "lost": -1.3, "awful": -3.0, "dirty": -1.9,
    "poor": -2.1, "terrible": -3.1, "rude": -2.0, "cramped": -1.5, "horrible": -2.5, "hate": -2.7,
    "disappointing": -2.2, "broken": -1.8, "late": -1.0, "slow": -1.0, "problem": -1.7, "sad": -2.1,
}
# Intensifiers and dampeners: their effect on the next sentiment word.
BOOST_UP = ["very", "really", "extremely", "absolutely", "incredibly", "totally", "completely",
            "highly", "especially", "particularly", "so", "most"]
BOOST_DOWN = ["slightly", "somewhat", "barely", "hardly", "marginally", "kinda", "little"]
NEGATIONS = ["not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere", "cannot",
             "without"]
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALE = -0.74
BANG_BOOST = 0.292
NORMALISER = 15.0


def _token_tables(df: DataFrame, text: str, lexicon: dict[str, float] | Column | None) -> DataFrame:
    """Per-token lookups done once: lower-cased tokens, lexicon valence,
    intensifier shift and negation flag, each an array aligned with the tokens."""
    lex_map = lexicon if isinstance(lexicon, Column) else F.create_map(
        *[x for k, v in (lexicon or DEFAULT_LEXICON).items() for x in (F.lit(k), F.lit(float(v)))])
    boost_map = F.create_map(*([x for w in BOOST_UP for x in (F.lit(w), F.lit(BOOST))]
                               + [x for w in BOOST_DOWN for x in (F.lit(w), F.lit(-BOOST))]))
    negs = F.array(*[F.lit(w) for w in NEGATIONS])
    t = F.col(text)
    step = df.withColumns({
        "_raw": F.coalesce(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>")),
        "_mixed": F.coalesce(t.rlike("[a-z]") & t.rlike("[A-Z]"), F.lit(False))})
    step = step.withColumn("_low", F.transform("_raw", F.lower))
    return step.withColumns({
        "_base": F.transform("_low", lambda w: F.coalesce(F.try_element_at(lex_map, w), F.lit(0.0))),
        "_boost": F.transform("_low", lambda w: F.coalesce(F.element_at(boost_map, w), F.lit(0.0))),
        "_isneg": F.transform("_low", lambda w: F.array_contains(negs, w) | w.endswith("n't")),
        "_but": F.array_position("_low", "but")})


def _valences() -> Column:
    """The adjusted valence of every token (0 for words outside the lexicon).

    A sentiment word is scaled by negations within three tokens before it,
    shifted by intensifiers within three tokens (damped with distance) and by
    capitals when the text mixes cases, and weighted 0.5 before and 1.5 after
    the first "but".  All neighbour access is by array index.
    """
    def at(name, i):
        return F.element_at(F.col(name), i + 1)

    def valence(tok, i):
        base = at("_base", i)
        sign = F.signum(base)
        caps = F.when(F.col("_mixed") & (tok == F.upper(tok)) & tok.rlike("[A-Z]"), sign * CAPS_BOOST).otherwise(0.0)
        v = base + caps
        for j, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            ok = (i >= j) & (at("_base", i - j) == 0)
            v = v + F.when(ok, sign * at("_boost", i - j) * damp).otherwise(0.0)
        for j in (1, 2, 3):
            v = v * F.when((i >= j) & at("_isneg", i - j), F.lit(NEGATION_SCALE)).otherwise(1.0)
        but_at, pos1 = F.col("_but"), i + 1
        v = (v * F.when((but_at > 0) & (pos1 < but_at), 0.5)
             .when((but_at > 0) & (pos1 > but_at), 1.5).otherwise(1.0))
        return F.when(base == 0, F.lit(0.0)).otherwise(v)

    return F.transform(F.col("_raw"), valence)


def score_sentiment(df: DataFrame, text: str, lexicon: dict[str, float] | Column | None = None) -> DataFrame:
    """Add ``neg``, ``neu``, ``pos`` and ``compound`` scores of column ``text``.

    ``lexicon`` gives words their valence: a dictionary, or a map column that needs
    to hold only the words of its own row, so a lexicon table can be of any size.

    Exclamation marks add emphasis (at most four); compound is the emphasised
    sum normalised to [-1, 1].  Each intermediate is its own projection, so
    the per-token valence array is computed once per row.
    """
    t = F.col(text)
    bangs = F.least(F.length(t) - F.length(F.regexp_replace(t, "!", "")), F.lit(4))
    step = _token_tables(df, text, lexicon)
    step = step.withColumns({"_vals": _valences(), "_emph": F.coalesce(bangs, F.lit(0)) * BANG_BOOST})
    step = step.withColumns({
        "_total": F.aggregate("_vals", F.lit(0.0), lambda a, x: a + x),
        "_pos": F.aggregate(F.filter("_vals", lambda x: x > 0), F.lit(0.0), lambda a, x: a + x + 1),
        "_neg": F.aggregate(F.filter("_vals", lambda x: x < 0), F.lit(0.0), lambda a, x: a + x - 1),
        "_neu": F.size(F.filter("_vals", lambda x: x == 0)).cast("double")})
    total, emph, pos_sum, neg_sum = F.col("_total"), F.col("_emph"), F.col("_pos"), F.col("_neg")
    step = step.withColumns({
        "_s": F.when(total > 0, total + emph).when(total < 0, total - emph).otherwise(total),
        "_pe": F.when(pos_sum > F.abs(neg_sum), pos_sum + emph).otherwise(pos_sum),
        "_ne": F.when(pos_sum < F.abs(neg_sum), neg_sum - emph).otherwise(neg_sum)})
    step = step.withColumn("_den", F.col("_pe") + F.abs(F.col("_ne")) + F.col("_neu"))

    def share(x):
        return F.when(F.col("_den") > 0, F.round(F.abs(F.col(x) / F.col("_den")), 3)).otherwise(0.0)

    s_ = F.col("_s")
    compound = F.greatest(F.least(s_ / F.sqrt(s_ * s_ + NORMALISER), F.lit(1.0)), F.lit(-1.0))
    out = step.withColumns({"neg": share("_ne"), "neu": share("_neu"), "pos": share("_pe"),
                            "compound": F.round(compound, 4)})
    return out.drop("_raw", "_mixed", "_low", "_base", "_boost", "_isneg", "_but", "_vals", "_emph", "_total",
                    "_pos", "_neg", "_neu", "_s", "_pe", "_ne", "_den")
