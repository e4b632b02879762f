"""Wording of common licence notices.

Each is a label, the phrases without which a text is no such notice, and the
wording.  A licence may have a full notice and a short statement.
"""

NOTICES = [
    ("mit", ["permission is hereby granted free of charge", "the software is furnished to do so"], """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("isc", ["permission to use copy modify", "provided that the above copyright notice"], """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", ["redistribution and use in source and binary forms"], """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""),
    ("bsd-3-clause", ["redistribution and use in source and binary forms", "neither the name"], """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""),
    ("zlib", ["provided as is", "altered source versions"], """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software. This notice may not be removed or altered from any source distribution."""),
    ("unlicense", ["unencumbered software released into the public domain"], """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""),
    ("boost", ["boost software license"], """
Distributed under the Boost Software License, Version 1.0. See accompanying file or copy at boost.org."""),
    ("apache-2.0", ["apache license", "in compliance with the license"], """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at apache.org. Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied."""),
    ("apache-2.0", ["apache license version 2"], "Licensed under the Apache License, Version 2.0."),
    ("gpl", ["free software", "gnu general public license"], """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("gpl", ["under the gnu general public license"], """
This work is licensed under the GNU General Public License, version 3."""),
    ("lgpl", ["free software", "gnu lesser general public license"], """
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later
version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("agpl", ["free software", "gnu affero general public license"], """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""),
    ("mpl-2.0", ["mozilla public license"], """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at mozilla.org."""),
    ("epl-2.0", ["eclipse public license"], """
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is
available at eclipse.org."""),
    ("cc0", ["cc0"], """
To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.
This work is marked with CC0 1.0 Universal."""),
    ("cc-by", ["creative commons attribution"], """
This work is licensed under a Creative Commons Attribution 4.0 International License."""),
    ("cc-by-sa", ["creative commons attribution sharealike"], """
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."""),
    ("cc-by-nc", ["creative commons attribution noncommercial"], """
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."""),
    ("cc-by-sa", ["cc by sa"], "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", ["cc by nc"], "Licensed under CC BY-NC 4.0."),
    ("mit", ["under the mit license"], "Released under the MIT License."),
]
