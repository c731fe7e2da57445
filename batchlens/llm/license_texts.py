"""Licence notices as projects and pages carry them: a label and the text, or its opening part where the
whole licence is many pages long. Punctuation and case don't matter."""

_WARRANTY = (
    "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
    "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
    "authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, "
    "tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.")

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program "
    "is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of "
    "merchantability or fitness for a particular purpose. See the {0} for more details.")

NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
     "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
     "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
     "notice and this permission notice shall be included in all copies or substantial portions of the Software. " + _WARRANTY),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
     "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
     "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
     "governing permissions and limitations under the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", _GNU.format("GNU General Public License", 3)),
    ("lgpl", _GNU.format("GNU Lesser General Public License", 3)),
    ("agpl", _GNU.format("GNU Affero General Public License", 3)),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
     "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
     "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
     "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission. This software is provided by "
     "the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, "
     "the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
     "copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential "
     "damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or "
     "business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort "
     "(including negligence or otherwise) arising in any way out of the use of this software, even if advised of the "
     "possibility of such damage."),
    ("bsd",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met"),
    ("isc",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies. The software is provided "
     "\"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of "
     "merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or consequential "
     "damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, "
     "negligence or other tortious action, arising out of or in connection with the use or performance of this software."),
    ("mpl",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
     "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("unlicense",
     "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
     "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
     "commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of "
     "this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for "
     "the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an "
     "overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. " + _WARRANTY),
    ("zlib",
     "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
     "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
     "purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following "
     "restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original "
     "software. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
     "original software. 3. This notice may not be removed or altered from any source distribution."),
    ("cc0",
     "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
]
