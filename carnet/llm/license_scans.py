"""Licence scans: sentences are recognised one by one, then their order is matched against licence rules.

A text is cut into sentences and normalised; each known sentence gets an identifier. A licence is
found if its rule, a sequence of identifiers, occurs in the text in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm.tables import read, settled, with_row

#: Identifiers of licence sentences and the patterns that recognise them in normalised text (lower case,
#: letters and digits only, single spaces). The first pattern that fits counts.
SENTENCES = {
    "apache2_grant": r"licensed under (the )?apache (software )?license (version )?2 0",
    "apache2_terms": r"you may not use this file except in compliance with the license",
    "apache2_copy": r"you may obtain a copy of the license at",
    "as_is_unless": r"unless required by applicable law or agreed to in writing",
    "mit_short": r"((released|licensed|distributed|available) under (the )?(terms of the )?mit license|mit licensed|licensed under (the )?mit$)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "0bsd_grant": r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted$",
    "isc_grant": r"permission to use copy modify and (or )?distribute this software for any purpose",
    "keep_notice": r"(the )?above copyright notice and this permission notice shall be included",
    "as_is": r"(this |the )?software is provided as is without warranty",
    "as_is_disclaimer": r"software is provided as is and .*disclaims? all warranties",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": r"neither the name of .* may be used to endorse or promote",
    "agpl3_short": r"gnu affero general public license (as published .*)?(v|version )3",
    "lgpl3_short": r"gnu lesser general public license (as published .*)?(v|version )3",
    "lgpl21_short": r"gnu lesser general public license (as published .*)?(v|version )2 1",
    "gpl3_short": r"gnu general public license (as published .*)?(v|version )3",
    "gpl2_short": r"gnu general public license (as published .*)?(v|version )2",
    "agpl_published": r"gnu affero general public license as published by",
    "lgpl_published": r"gnu (lesser|library) general public license as published by",
    "gpl_published": r"gnu general public license as published by",
    "version_2": r"^(either )?version 2 of the license",
    "version_2_1": r"^(either )?version 2 1 of the license",
    "version_3": r"^(either )?version 3 of the license",
    "gpl_warranty": r"without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl2_short": r"subject to the terms of the mozilla public license v(ersion)? ?2 0",
    "mpl_terms": r"subject to the terms of the mozilla public license v$",
    "number_2_0": r"^2 0$",
    "spdx_apache2": r"^spdx license identifier apache 2 0$",
    "spdx_mit": r"^spdx license identifier mit$",
    "spdx_isc": r"^spdx license identifier isc$",
    "spdx_0bsd": r"^spdx license identifier 0bsd$",
    "spdx_bsd3": r"^spdx license identifier bsd 3 clause$",
    "spdx_bsd2": r"^spdx license identifier bsd 2 clause$",
    "spdx_agpl3": r"^spdx license identifier agpl 3 0( only| or later)?$",
    "spdx_lgpl3": r"^spdx license identifier lgpl 3 0( only| or later)?$",
    "spdx_lgpl21": r"^spdx license identifier lgpl 2 1( only| or later)?$",
    "spdx_lgpl2": r"^spdx license identifier lgpl 2 0( only| or later)?$",
    "spdx_gpl3": r"^spdx license identifier gpl 3 0( only| or later)?$",
    "spdx_gpl2": r"^spdx license identifier gpl 2 0( only| or later)?$",
    "spdx_mpl2": r"^spdx license identifier mpl 2 0( no copyleft exception)?$",
    "spdx_unlicense": r"^spdx license identifier unlicense$",
    "cc0": r"(cc0 1 0|creative commons zero)",
    "cc_by_nc_sa": r"(cc by nc sa|creative commons attribution noncommercial sharealike)",
    "cc_by_nc_nd": r"(cc by nc nd|creative commons attribution noncommercial noderivatives)",
    "cc_by_nc": r"(cc by nc|creative commons attribution noncommercial)",
    "cc_by_sa": r"(cc by sa|creative commons attribution sharealike)",
    "cc_by_nd": r"(cc by nd|creative commons attribution noderivatives)",
    "cc_by": r"(cc by (\d|licen[sc]e|international|unported)|(licen[sc]ed?|under|terms) .*cc by$|creative commons attribution)",
    "unlicense": r"free and unencumbered software released into the public domain",
    "other_grant": r"(licensed|released|distributed) under .*licen[sc]e",
    "all_rights": r"all rights reserved",
}

#: Licences and the sentences that must occur in this order, perhaps with others between them. Two in one
#: string are halves of a notice that has a sentence mark inside: the second must follow at once.
RULES = [
    ("Apache-2.0", ["apache2_grant"]),
    ("Apache-2.0", ["apache2_terms", "apache2_copy"]),
    ("MIT", ["mit_short"]),
    ("MIT", ["mit_grant", "keep_notice", "as_is"]),
    ("ISC", ["isc_grant", "as_is"]),
    ("ISC", ["isc_grant", "as_is_disclaimer"]),
    ("0BSD", ["0bsd_grant", "as_is"]),
    ("0BSD", ["0bsd_grant", "as_is_disclaimer"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("AGPL-3.0", ["agpl3_short"]),
    ("AGPL-3.0", ["agpl_published version_3"]),
    ("LGPL-3.0", ["lgpl3_short"]),
    ("LGPL-3.0", ["lgpl_published version_3"]),
    ("LGPL-2.1", ["lgpl21_short"]),
    ("LGPL-2.1", ["lgpl_published version_2_1"]),
    ("LGPL-2.0", ["lgpl_published version_2"]),
    ("GPL-3.0", ["gpl3_short"]),
    ("GPL-3.0", ["gpl_published version_3"]),
    ("GPL-2.0", ["gpl2_short"]),
    ("GPL-2.0", ["gpl_published version_2"]),
    ("MPL-2.0", ["mpl2_short"]),
    ("MPL-2.0", ["mpl_terms number_2_0"]),
    ("CC0-1.0", ["cc0"]),
    ("CC-BY-NC-SA", ["cc_by_nc_sa"]),
    ("CC-BY-NC-ND", ["cc_by_nc_nd"]),
    ("CC-BY-NC", ["cc_by_nc"]),
    ("CC-BY-SA", ["cc_by_sa"]),
    ("CC-BY-ND", ["cc_by_nd"]),
    ("CC-BY", ["cc_by"]),
    ("Unlicense", ["unlicense"]),
    ("Apache-2.0", ["spdx_apache2"]),
    ("MIT", ["spdx_mit"]),
    ("ISC", ["spdx_isc"]),
    ("0BSD", ["spdx_0bsd"]),
    ("BSD-3-Clause", ["spdx_bsd3"]),
    ("BSD-2-Clause", ["spdx_bsd2"]),
    ("AGPL-3.0", ["spdx_agpl3"]),
    ("LGPL-3.0", ["spdx_lgpl3"]),
    ("LGPL-2.1", ["spdx_lgpl21"]),
    ("LGPL-2.0", ["spdx_lgpl2"]),
    ("GPL-3.0", ["spdx_gpl3"]),
    ("GPL-2.0", ["spdx_gpl2"]),
    ("MPL-2.0", ["spdx_mpl2"]),
    ("Unlicense", ["spdx_unlicense"]),
]
#: A more specific licence hides the one it contains.
HIDES = {"BSD-3-Clause": "BSD-2-Clause"}

#: Only texts with one of these words are cut into sentences.
HINT = r"(?i)licen[sc]|permission|redistribution|warrant|copyright|rights reserved|\bCC[ -]?(BY|0)|creative commons|unencumbered"
#: Sentences end at a mark followed by a blank; a line break inside a sentence is a blank.
SENTENCE_END = r"(?<=[.;:!?])\s+"
#: An operator between the licences of an SPDX line, and the name of a licence there.
SPDX_OPERATOR = r"[ \t)]+(?:OR|AND)[ \t(]+(?<=(?i:SPDX-License-Identifier):[^\r\n]{0,1000})"
SPDX_NAME = r"(?i)SPDX-License-Identifier:[ \t(]*([\w.+-]+)"
#: A line such as "License: MIT", which names a licence by its SPDX identifier.
NAMED = (
    r"(?i)(?<![\w-])licen[sc]e:[ \t]*(?=(?:MIT|ISC|0BSD|Apache-2\.0|BSD-[23]-Clause|[AL]?GPL-[23]\.[01](?:-only|-or-later)?|MPL-2\.0|Unlicense)"
    r"(?![\w-]|\.\w))"
)


def sentence_ids(text: str) -> Column:
    """The identifiers of the known licence sentences in the column ``text``, in order."""
    # each licence of an SPDX line becomes a sentence of its own
    lines = F.regexp_replace(F.regexp_replace(text, NAMED, "SPDX-License-Identifier: "), SPDX_OPERATOR, " SPDX-License-Identifier: ")
    sentences = F.transform(
        F.split(F.regexp_replace(lines, SPDX_NAME, "; SPDX-License-Identifier $1; "), SENTENCE_END), lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    )

    def known(sentence: Column) -> Column:
        found = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES.items()):
            found = F.when(sentence.rlike(rf"\b{pattern}\b"), name).otherwise(found)
        return found

    ids = F.filter(F.transform(F.filter(sentences, lambda s: s != ""), known), lambda name: name.isNotNull())
    return F.when(F.col(text).rlike(HINT), ids).otherwise(F.array().cast("array<string>"))


def with_licenses(docs: DataFrame) -> DataFrame:
    """``with_row(docs)`` with ``sentences`` (identifiers in text order) and ``licenses`` (in the order of ``RULES``).

    Licence sentences that complete no rule stay visible in ``sentences``. Null and empty texts have none; rows are
    judged one by one, so repeated rows give equal results.
    """
    df = with_row(docs).withColumn("sentences", sentence_ids("text")).withColumn("sequence", F.array_join("sentences", " "))
    names = [
        F.when(F.col("sequence").rlike(r"\b" + r"\b.*\b".join(ids) + r"\b"), name) for name, ids in RULES
    ]
    df = df.withColumn("found", F.array_distinct(F.array_compact(F.array(*names))))
    hidden = F.array_compact(F.array(*[F.when(F.array_contains("found", name), other) for name, other in HIDES.items()]))
    return df.withColumn("licenses", F.array_except("found", hidden)).drop("sequence", "found")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, and the licence sentences seen."""
    return settled(with_licenses(read(spark, root, "documents")).select("doc_id", "licenses", "sentences"))
