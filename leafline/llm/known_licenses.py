"""License catalogs for license scanning, either built in or loaded from a directory."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
more details.
You should have received a copy of the GNU General Public License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

# Published texts of short licenses and standard headers of long licenses, keyed by SPDX identifier.
TEXTS = {
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    "ISC": _ISC,
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
}

# Canonical digests of the published full texts of long licenses. A second digest, where present, covers the
# text up to "END OF TERMS AND CONDITIONS", because the appendix is often omitted.
DIGESTS = (
    ("Apache-2.0", "d51b3af89a457638d4ab9e206d3656562d2c6d3184859c0249be5dae672446ac"),
    ("Apache-2.0", "04a7928d7ecab067816e6786aa6432baa64bfedc419d3f61ee32a52a83d0c93d"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    (
        "BSD-3-Clause",
        "6f3cace02a6df9041aef9c2a334279febd77e3401e7cdb9fb15084d084079567",
    ),
    ("CC0-1.0", "8ce56f4e920ad64762b08c170dab01f6c68e9f87667c8613848c2d380baada11"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "3cab9db02642ba382bf07429305fc7c912b965b23bb1a6d9db1c4d0614c134dd"),
    ("GPL-1.0", "a049be41a372b9130e4a46e3fc990544aa991c635bce2e58f16792fedfc5610b"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "261bfea4adf90f0a1ee61f88187cc66a98175c445262dc6a21cfc79932849d8d"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "e702d2d9d2b6909f3a884d2895ecd8ea2c6f4dc1914ef84b5587e3dd7857a9ed"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "a6051bd761233b32ee9157ff5c2b2f187723af71f4f28c6ceb118946b3d628a3"),
    ("MPL-2.0", "9880cdf8bda53f6559c558020192d3a92a705b9e51c319aaa32616333faa972d"),
)

# License aliases used in notices, in addition to the SPDX identifiers.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
    "CC-BY-NC-4.0": ("Creative Commons Attribution-NonCommercial 4.0 International",),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": ("Creative Commons Attribution-NoDerivatives 4.0 International",),
    "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": (),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}

# One-line notices follow the template "{subject} {verb} under {article} {name}".
SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
VERBS = ("licensed", "released", "distributed", "available")
ARTICLES = ("", "a", "the", "the terms of the")


def _generate_notices() -> Iterator[tuple[str, str]]:
    for license_id, text in TEXTS.items():
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n{text}"
    prefixes = [
        f"{subject} {verb} under {article}"
        for subject in SUBJECTS
        for verb in VERBS
        for article in ARTICLES
    ]
    for license_id, aliases in NAMES.items():
        for prefix in (*prefixes, "SPDX-License-Identifier:", "License:"):
            for name in (license_id, *aliases):
                yield license_id, f"{prefix} {name}"
                yield license_id, f"{prefix} {name} License"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return each ``license_id`` with a ``text`` (short license, header or notice) or a ``digest`` (long license)."""
    rows = [(name, text, None) for name, text in _generate_notices()] + [
        (name, None, digest) for name, digest in DIGESTS
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["license_id", "text", "digest"])
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a directory of ``{license_id}.txt`` files, such as the SPDX list."""
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license_id",
        "value AS text",
    )
