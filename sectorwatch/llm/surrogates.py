"""Replaces personal data and secrets in texts by made-up values of the same type and format.

Everything is a column expression: texts are matched once, and only texts with a match are taken apart.
Each replacement follows from the key and the value, so one person or number gets the same
surrogate in every document. Digits of numbers and addresses go through a keyed Feistel network,
which is one to one: different numbers of one format never share a surrogate. Other surrogates come
from a keyed digest. Within a document, values that share a surrogate, or whose surrogate is
one of the document's own values, draw another one; persons that still clash then get a name made
from their place among the document's values. A person's names on their own ("Smith said") get the same
surrogates as in the full name.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorwatch.llm.tables import unused_name

# First names by script and gender, from which surrogates of the same script and gender are drawn.
FIRST_NAMES = {
    ("latin", "f"): "Aisha Alice Amina Anna Barbara Camille Carmen Charlotte Clara Elena Elizabeth Emily Emma Fatima Giulia Grace Hannah Helen Ingrid "
                    "Isabel Jennifer Jessica Julia Laura Linda Lucia Maria Marie Mary Mei Nina Olivia Patricia Priya Sarah Sofia Susan Yuki",
    ("latin", "m"): "Adam Ahmed Alexander Andrew Antonio Arjun Carlos Charles Christopher Daniel David Felix George Giovanni Hans Hiroshi James Jean Jorge "
                    "John Joseph Karl Lars Lucas Marco Matthew Michael Mohammed Omar Pablo Paul Peter Pierre Rahul Richard Robert Thomas Wei William",
    ("cyrillic", "f"): "Анна Вера Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна",
    ("cyrillic", "m"): "Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей",
}
TITLES = {"m": "Mr Herr Señor Monsieur Signor", "f": "Mrs Ms Miss Frau Señora Madame Signora", "": "Dr Prof Professor"}
#: Words after a name that make it the name of a thing.
NAMED_THINGS = ("Academy Airport Avenue Award Bridge Building Cathedral Center Centre Church Clinic College Company Corporation Foundation Gallery Hall Hospital "
                "Hotel House Inc Institut Institute International Island Lake Library Ltd Medal Memorial Museum Park Platz Prize River Road School Society "
                "Square Stadium Station Straße Street Theater Theatre Tower University")
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zo lu", "cyrillic": "ба де фи го ка ле ми но па ре си то ва ве зо лу"}

EMAIL = r"[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,126}+"
SECRET = r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{5,}[^\s\"',;.:!?)]"
ACCESS_KEY = r"(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
CARD = r"\d{4}(?:[ -]?\d{4}){3}(?!\w)"
PHONE = r"(?:\+(?:\d[ .()-]{0,2}){7,14}\d|(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\w)"
LONG_ADDRESS = r"(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?!\w)"
SOCIAL_NUMBER = r"\d{3}-\d{2}-\d{4}(?![\w-])"
_NAME = r"\p{Lu}[\p{Ll}'’-]{1,40}+"
_FIRST = "|".join(" ".join(FIRST_NAMES.values()).split())
_TITLE = "|".join(" ".join(TITLES.values()).split())
_NO_THING = rf"(?! (?:{'|'.join(NAMED_THINGS.split())})(?!\p{{L}}))"
#: A title or a known first name, or two names where a text introduces somebody or an e-mail address follows.
PERSON = (rf"(?=\p{{Lu}})(?:(?:{_TITLE})\.? {_NAME}(?: {_NAME})?+|(?:{_FIRST}) {_NAME}|(?<=(?:name is|[Nn]ame:|Dear|[Cc]ontact:?|named) ){_NAME} {_NAME}"
          rf"|{_NAME} {_NAME}(?=,? [(<]?[\w.%+-]{{1,64}}+@)){_NO_THING}")
PERSON_WORDS = r"^[\p{L}.]+ [\p{L}'’ -]+$"
#: A name on its own; of interest only if it belongs to a person of the text.
LONE_NAME = rf"(?<![\w\p{{L}}]){_NAME}(?![\w\p{{L}}]){_NO_THING}"
#: Tried only where a word, a plus sign or a bracket begins.
ENTITY = rf"(?<![\w\p{{L}}.%+-])(?=[\w\p{{Lu}}.%+(-])(?:{SECRET}|{EMAIL}|{ACCESS_KEY}|{ACCOUNT}|{LONG_ADDRESS}|{ADDRESS}|{CARD}|{PHONE}|{SOCIAL_NUMBER}|{PERSON})"
ATTEMPTS = 3


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(value: str, name: str, body: str) -> str:
    """SQL for body with name bound to value, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _letters(key: str, what: str, size: int) -> str:
    """SQL for size lower-case letters that follow from the key and a value."""
    return f"translate(substr(sha2(concat_ws('|', {key}, {what}), 256), 1, {size}), '0123456789', 'ghijklmnop')"


def _network(left: str, right: str, left_range: str, right_range: str, salt: str) -> str:
    """SQL for a keyed one-to-one change of a pair of numbers within their ranges."""
    return (f"aggregate(sequence(1, 6), named_struct('l', {left}, 'r', {right}), (s, i) -> IF(i % 2 = 0,"
            f" named_struct('l', pmod(s.l + pmod(xxhash64({salt}, i, s.r), {left_range}), {left_range}), 'r', s.r),"
            f" named_struct('l', s.l, 'r', pmod(s.r + pmod(xxhash64({salt}, i, s.l), {right_range}), {right_range}))))")


def _number(key: str) -> str:
    """SQL for m with its digits changed, except the first of a card and a country code."""
    digits = "regexp_replace(m, '[^0-9]', '')"
    kept = "CASE WHEN m RLIKE '^[+][0-9]{4}' THEN 2 WHEN m LIKE '+%' THEN length(regexp_extract(m, '^.([0-9]+)', 1)) WHEN m RLIKE '^[0-9]{4}[ -]?[0-9]{4}' THEN 1 ELSE 0 END"
    half, rest = "CAST((length(d) - k) DIV 2 AS INT)", "CAST((length(d) - k + 1) DIV 2 AS INT)"
    changed = _network(f"CAST(substr(d, k + 1, {half}) AS BIGINT)", f"CAST(substr(d, k + 1 + {half}) AS BIGINT)",
                       f"CAST(pow(10, {half}) AS BIGINT)", f"CAST(pow(10, {rest}) AS BIGINT)", f"{key}, a, length(d), k")
    joined = _let(changed, "x", f"concat(substr(d, 1, k), lpad(CAST(x.l AS STRING), {half}, '0'), lpad(CAST(x.r AS STRING), {rest}, '0'))")
    placed = ("aggregate(split(m, ''), named_struct('t', '', 'k', 1), (s, c) -> IF(c RLIKE '^[0-9]$',"
              " named_struct('t', concat(s.t, substr(n, s.k, 1)), 'k', s.k + 1), named_struct('t', concat(s.t, c), 'k', s.k)), s -> s.t)")
    return _let(digits, "d", _let(kept, "k", _let(joined, "n", placed)))


def _ip_address(key: str) -> str:
    part = [f"CAST(split(m, '[.]')[{i}] AS BIGINT)" for i in range(4)]
    # Parts over 255 are not addresses; they stay apart from the others in a range of their own.
    changed = _network(f"{part[0]} * 1000 + {part[1]}", f"{part[2]} * 1000 + {part[3]}", "1000000L", "1000000L", f"{key}, a")
    real = _network(f"{part[0]} * 256 + {part[1]}", f"{part[2]} * 256 + {part[3]}", "65536L", "65536L", f"{key}, a")
    dotted = "concat_ws('.', x.l DIV {0}, x.l % {0}, x.r DIV {0}, x.r % {0})"
    return f"IF(forall(split(m, '[.]'), p -> CAST(p AS INT) < 256), {_let(real, 'x', dotted.format(256))}, {_let(changed, 'x', dotted.format(1000))})"


def _long_address(key: str) -> str:
    """SQL for an IPv6 address m with other digits in each of its groups."""
    return f"array_join(transform(split(m, ':'), (g, i) -> substr(sha2(concat_ws('|', {key}, a, i, lower(m)), 256), 1, length(g))), ':')"


def _account(key: str) -> str:
    """SQL for an IBAN m with other digits and letters and a right check number; without a right one, m stays as it is."""
    # A letter counts as two digits, A as 10.
    rest = "aggregate(split({0}, ''), 0L, (s, c) -> IF(c = '', s, IF(c < 'A', s * 10 + CAST(c AS INT), s * 100 + ascii(c) - 55) % 97))"
    digest = f"sha2(concat_ws('|', {key}, a, replace(m, ' ', '')), 256)"
    changed = (f"array_join(transform(split(substr(replace(m, ' ', ''), 5), ''), (c, i) -> IF(c = '', '', "
               f"{_let(f'pmod(xxhash64({digest}, i), 260)', 'n', 'IF(c < chr(65), CAST(n % 10 AS STRING), chr(65 + n % 26))')})), '')")
    check = rest.format("concat(b, substr(m, 1, 2), '00')")
    whole = f"concat(substr(m, 1, 2), lpad(CAST(98 - {check} AS STRING), 2, '0'), b)"
    placed = ("aggregate(split(m, ''), named_struct('t', '', 'k', 1), (s, c) -> IF(c = ' ', named_struct('t', concat(s.t, c), 'k', s.k),"
              " named_struct('t', concat(s.t, substr(n, s.k, 1)), 'k', s.k + 1)), s -> s.t)")
    valid = rest.format("concat(substr(replace(m, ' ', ''), 5), substr(m, 1, 4))")
    return f"IF({valid} = 1, {_let(changed, 'b', _let(whole, 'n', placed))}, m)"


def _person(key: str, secret: str) -> str:
    """SQL for m with its names changed one by one: first names within script and gender, others by syllables."""
    cases = []
    for names in FIRST_NAMES.values():
        # The names stand in a circle whose order follows from the key; each attempt takes one further on.
        own = sorted(names.split(), key=lambda name: sha256(f"{secret}|{name}".encode()).digest())
        array = "array(" + ", ".join(map(_quoted, own)) + ")"
        cases.append(f"WHEN array_contains({array}, w) THEN {array}[CAST(pmod(array_position({array}, w) + a, {len(own)}) AS INT)]")
    titles = "array(" + ", ".join(_quoted(t + dot) for t in _TITLE.split("|") for dot in ("", ".")) + ")"
    # Later attempts have longer surnames to choose from.
    surname = {script: f"initcap(array_join(transform(sequence(1, 4 + a), i -> split('{parts}', ' ')[CAST(pmod(xxhash64({key}, a, i, w), 16) AS INT)]), ''))"
               for script, parts in SYLLABLES.items()}
    return (f"array_join(transform(split(m, ' '), w -> CASE WHEN array_contains({titles}, w) THEN w {' '.join(cases)}"
            f" WHEN w RLIKE '^\\\\p{{IsCyrillic}}' THEN {surname['cyrillic']} ELSE {surname['latin']} END), ' ')")


def _numbered_person(key: str) -> str:
    """SQL for person s with a last name that no other value has: longer than drawn ones, and ending in m's place in own."""
    def name(script: str) -> str:
        parts = f"split('{SYLLABLES[script]}', ' ')"
        drawn = f"transform(sequence(1, 8), i -> {parts}[CAST(pmod(xxhash64({key}, i, m), 16) AS INT)])"
        place = f"transform(split(hex(array_position(own, m)), ''), c -> {parts}[CAST(conv(c, 16, 10) AS INT)])"
        return f"initcap(array_join(concat({drawn}, {place}), ''))"

    last = "substring_index(s, ' ', -1)"
    return f"concat(substr(s, 1, length(s) - length({last})), IF({last} RLIKE '^\\\\p{{IsCyrillic}}', {name('cyrillic')}, {name('latin')}))"


def surrogate_sql(key: str) -> str:
    """SQL for the surrogate of a matched value m at attempt a."""
    k = _quoted(key)
    secret = "regexp_extract(m, '^[A-Za-z_]+\\\\s*[=:]\\\\s*[\"\\']?', 0)"
    value = _let(secret, "p", "concat(p, " + _let("substr(m, length(p) + 1)", "v",
                 f"substr(repeat(sha2(concat_ws('|', {k}, a, v), 256), CAST(ceil(length(v) / 64) AS INT)), 1, length(v))") + ")")
    domain = _letters(k, "lower(substring_index(m, '@', -1))", 8)
    return (f"CASE WHEN m RLIKE {_quoted('^' + SECRET + '$')} THEN {value}"
            f" WHEN m LIKE '%@%' THEN concat({_letters(k, 'a, lower(m)', 12)}, '@', {domain}, '.example.com')"
            f" WHEN m RLIKE '^A[KS]IA[0-9A-Z]{{16}}$' THEN concat(substr(m, 1, 4), upper({_letters(k, 'a, m', 16)}))"
            f" WHEN m RLIKE '^[0-9]+([.][0-9]+){{3}}$' THEN {_ip_address(k)}"
            f" WHEN m RLIKE '^[A-Z]{{2}}[0-9]{{2}}' THEN {_account(k)}"
            f" WHEN m LIKE '%:%' THEN {_long_address(k)}"
            f" WHEN m RLIKE '^[0-9+(]' THEN {_number(k)}"
            f" ELSE {_person(k, key)} END")


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """documents with personal data in text replaced, and n_entities, the number of replaced values.

    Detected are e-mail and IP addresses, phone, card, account and social security numbers, access keys, values of
    passwords and tokens, and persons: by a title, a known first name or how the text introduces them. Names of
    institutions and places after persons stay. Once a text has a person, the names of that person also change where they
    stand alone; n_entities does not count these. Everything else in a text stays as
    it is. Null and empty texts stay so, with 0 entities. Repeated rows get equal results. An
    existing column n_entities is replaced.
    """
    pattern = _quoted(ENTITY)
    first = _let("0", "a", f"transform(found, m -> {surrogate_sql(key)})")
    # Sorted by surrogate, two values that share one are neighbours.
    shared = _let("sort_array(arrays_zip(given, found))", "pairs", "transform(filter(pairs, (x, i) -> x.given = get(pairs, i - 1).given"
                  " AND x.found <> get(pairs, i - 1).found), x -> x.given)")
    clashing = f"array_union({shared}, array_intersect(given, found))"
    again = f"zip_with(found, given, (m, s) -> IF(array_contains(taken, s), {surrogate_sql(key)}, s))"
    settled = (f"aggregate(sequence(1, {ATTEMPTS}), {first}, (given, a) -> "
               + _let(clashing, "taken", f"IF(size(taken) = 0, given, {again})") + ")")
    numbered = ("zip_with(found, given, (m, s) -> IF(array_contains(taken, s) AND s RLIKE '^[\\\\p{L}.]+ [\\\\p{L} ]+$', "
                f"{_numbered_person(_quoted(key))}, s))")
    settled = _let(settled, "given", _let(clashing, "taken", f"IF(size(taken) = 0, given, {_let('array_distinct(found)', 'own', numbered)})"))
    # Words of persons, with what they became; titles became themselves.
    persons = f"filter(arrays_zip(found, surrogates), x -> x.found RLIKE {_quoted(PERSON_WORDS)})"
    names = f"flatten(transform({persons}, x -> zip_with(split(x.found, ' '), split(x.surrogates, ' '), (w, s) -> named_struct('w', w, 's', s))))"
    alone = _quoted(LONE_NAME)
    linked = (f"IF(size(names) = 0 OR NOT p RLIKE {alone}, p, array_join(zip_with(split(p, {alone}), regexp_extract_all(p, {alone}, 0),"
              " (q, w) -> concat(q, coalesce(get(filter(names, n -> n.w = w), 0).s, w, ''))), ''))")
    joined = f"array_join(zip_with(split(text, {pattern}), surrogates, (p, s) -> concat({linked}, coalesce(s, ''))), '')"
    whole = _let(f"regexp_extract_all(text, {pattern}, 0)", "found", _let(settled, "surrogates", _let(names, "names", (
        f"named_struct('text', {joined}, 'n', size(filter(arrays_zip(found, surrogates), x -> x.found <> x.surrogates)))"))))
    done = unused_name(documents, "replaced")
    return (documents.withColumn("text", F.col("text").cast("string"))
            .withColumn(done, F.expr(f"IF(text RLIKE {pattern}, {whole}, named_struct('text', text, 'n', 0))"))
            .withColumns({"text": F.col(done)["text"], "n_entities": F.coalesce(F.col(done)["n"], F.lit(0))}).drop(done))
