"""English dictionary forms of nouns: a table of irregular forms, then rules for the plural's ending.

Which form a word takes depends on the word alone, never on what else a corpus holds. Words in other languages
are treated like English ones; their endings rarely fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Plurals that no rule covers.
IRREGULAR = {
    "men": "man", "women": "woman", "gentlemen": "gentleman", "policemen": "policeman", "children": "child",
    "grandchildren": "grandchild", "oxen": "ox", "mice": "mouse", "lice": "louse", "dice": "die", "geese": "goose",
    "feet": "foot", "teeth": "tooth", "criteria": "criterion", "phenomena": "phenomenon", "bacteria": "bacterium",
    "curricula": "curriculum", "memoranda": "memorandum", "strata": "stratum", "errata": "erratum",
    "cacti": "cactus", "fungi": "fungus", "nuclei": "nucleus", "radii": "radius", "stimuli": "stimulus",
    "alumni": "alumnus", "larvae": "larva", "formulae": "formula", "antennae": "antenna",
    "wolves": "wolf", "knives": "knife", "wives": "wife", "housewives": "housewife", "lives": "life", "leaves": "leaf",
    "halves": "half", "selves": "self", "shelves": "shelf", "loaves": "loaf", "thieves": "thief", "calves": "calf",
    "elves": "elf", "scarves": "scarf", "hooves": "hoof", "analyses": "analysis", "crises": "crisis", "theses": "thesis",
    "hypotheses": "hypothesis", "diagnoses": "diagnosis", "oases": "oasis", "parentheses": "parenthesis",
    "syntheses": "synthesis", "neuroses": "neurosis", "appendices": "appendix", "indices": "index", "matrices": "matrix",
    "vertices": "vertex", "quizzes": "quiz", "buses": "bus", "gases": "gas", "viruses": "virus", "bonuses": "bonus",
    "campuses": "campus", "statuses": "status", "censuses": "census", "circuses": "circus", "choruses": "chorus",
    "aches": "ache", "headaches": "headache", "caches": "cache", "moustaches": "moustache", "axes": "axe",
    "movies": "movie", "cookies": "cookie", "zombies": "zombie", "calories": "calorie", "rookies": "rookie",
    "shoes": "shoe", "toes": "toe", "foes": "foe", "canoes": "canoe", "aliases": "alias", "atlases": "atlas",
    "canvases": "canvas", "biases": "bias",
}
#: Words in -s that are no plurals, or have no other form.
UNCHANGED = [
    "news", "series", "species", "means", "headquarters", "diabetes", "rabies", "measles", "physics", "mathematics",
    "economics", "politics", "ethics", "athletics", "electronics", "statistics", "gymnastics", "linguistics", "genetics",
    "trousers", "scissors", "jeans", "pyjamas", "gas", "alias", "atlas", "bias", "canvas", "christmas", "texas", "lens",
    "chaos", "cosmos", "ethos", "kudos", "was", "has", "does", "goes", "always", "perhaps", "sometimes", "besides", "yes",
    "afterwards", "towards", "whereas", "as", "across", "ours", "yours", "hers", "theirs", "james", "wales", "athens",
]
#: Endings and what replaces them; the first that fits decides.
ENDINGS = [("sses", "ss"), ("shes", "sh"), ("ches", "ch"), ("xes", "x"), ("zzes", "zz"), ("ies", "y"), ("oes", "o"),
           ("ss", "ss"), ("us", "us"), ("is", "is"), ("s", "")]
#: Up to this length, -ies belongs to words like tie.
SHORT_IES = 4


def _looked_up(word: Column, table: dict[str, str]) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(text) for entry in table.items() for text in entry]), word)


def noun_lemma(word: Column) -> Column:
    """The singular of a lower-case English noun. Other words, and words of up to two letters, stay as they are."""
    in_s = {form: lemma for form, lemma in IRREGULAR.items() if form.endswith("s")} | {word: word for word in UNCHANGED}
    others = {form: lemma for form, lemma in IRREGULAR.items() if not form.endswith("s")}
    ruled = F.when(word.endswith("ies") & (F.length(word) <= SHORT_IES), F.substring(word, F.lit(1), F.length(word) - 1))
    for ending, instead in ENDINGS:
        ruled = ruled.when(word.endswith(ending), F.concat(F.substring(word, F.lit(1), F.length(word) - len(ending)), F.lit(instead)))
    return (F.when(F.length(word) < 3, word).when(word.endswith("s"), F.coalesce(_looked_up(word, in_s), ruled))
            .otherwise(F.coalesce(_looked_up(word, others), word)))
