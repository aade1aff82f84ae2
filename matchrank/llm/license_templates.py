"""Markup templates for common licenses and license notices.

``[[...]]`` marks optional text, ``((one|other))`` an alternation, and ``<<name:min-max>>`` a wildcard matching
``min`` to ``max`` words. ``<<name:min->>`` is unbounded and matches up to the first occurrence of the literal
text that follows it. Matching ignores case and punctuation.
"""

# Short phrases that name a license, by label.
LICENSE_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

_LICENSE_GRANT = "((licensed|released|distributed|published|available)) under [[the terms of]] [[((the|a))]]"
_LICENSE = "((license|licence))"
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    <<bullet:0-1>> Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    <<bullet:0-1>> Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution.
"""
_BSD_ENDORSEMENT = """
    <<bullet:0-1>> Neither the name of <<holder:1->> nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = 'This software is provided by <<holder:1->> "as is"'
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
    published by the Free Software Foundation, [[either]] version {}
"""

# Published license texts and standard notices, by label.
LICENSE_TEMPLATES = (
    (
        "mit",
        """[[Copyright <<holder:1-12>>]] Permission is hereby granted, free of charge, to any person obtaining a
        copy of this software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
        do so, subject to the following conditions: The above copyright notice and this permission notice
        [[(including the next paragraph)]] shall be included in all copies or substantial portions of the
        Software.""",
    ),
    ("mit", f"{_LICENSE_GRANT} MIT {_LICENSE}"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "apache-2",
        f"{_LICENSE_GRANT} Apache [[Software]] [[{_LICENSE}]] [[Version]] ((2|v2)) [[.0]]",
    ),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-2-clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-3-clause", "SPDX-License-Identifier: BSD-3-Clause"),
    (
        "isc",
        """Permission to use, copy, modify, and [[/or]] distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ),
    ("gpl-2", _GNU_NOTICE.format("General", 2)),
    (
        "gpl-2",
        f"{_LICENSE_GRANT} [[GNU]] ((General Public {_LICENSE}|GPL)) ((version 2|v2))",
    ),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", _GNU_NOTICE.format("General", 3)),
    (
        "gpl-3",
        f"{_LICENSE_GRANT} [[GNU]] ((General Public {_LICENSE}|GPL)) ((version 3|v3))",
    ),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", _GNU_NOTICE.format("((Lesser|Library)) General", "((2|3))")),
    ("agpl-3", _GNU_NOTICE.format("Affero General", 3)),
    (
        "mpl-2",
        "is subject to the terms of the Mozilla Public License, ((v.|version)) 2.0",
    ),
    ("cc-by", f"{_LICENSE_GRANT} ((Creative Commons Attribution|CC BY)) ((2|3|4)).0"),
    (
        "cc-by-sa",
        f"{_LICENSE_GRANT} ((Creative Commons Attribution ((ShareAlike|Share Alike))|CC BY-SA))",
    ),
    (
        "cc-by-nc",
        f"{_LICENSE_GRANT} ((Creative Commons Attribution ((NonCommercial|Non-Commercial))|CC BY-NC))",
    ),
    ("cc0", "CC0 1.0 [[Universal]] [[Public Domain Dedication]]"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("all-rights-reserved", "[[Copyright <<holder:1-12>>]] All rights reserved."),
)
