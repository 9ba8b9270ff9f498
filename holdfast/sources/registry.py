"""Registry of saved models, their model cards and the aliases that scoring jobs use to look them up."""

import hashlib
import json
from collections.abc import Iterable
from datetime import date

from holdfast.errors import DataError, IntegrityError, ProtocolError
from holdfast.sources.folders import Folder, serialize_json

CHAMPION = "champion"
PREVIOUS = "precedent"
CHALLENGER = "challenger"
_INDEX_FILE = "registry.json"


class ModelRegistry:
    """A file-based registry of JSON models, with a single index of hashes, aliases and promotion history.

    Models are referenced by alias, ``version_modele`` or name. A name resolves to the last model saved under it.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def entries(self) -> list[dict]:
        """Return one entry per saved model: name, version, family, variables, hash and file names."""
        return self._index()["models"]

    def aliases(self) -> dict[str, str]:
        """Return the mapping from alias to model hash."""
        return self._index()["aliases"]

    def history(self) -> list[dict]:
        """Return every promotion and rollback, with its date and the version deployed."""
        return self._index()["history"]

    def entry(self, model_ref: str) -> dict:
        """Look up a model's registry entry."""
        index = self._index()
        lookup_key = index["aliases"].get(model_ref, model_ref)
        matches = [
            row
            for row in index["models"]
            if lookup_key in (row["sha256"], row["version_modele"], row["name"])
        ]
        if not matches:
            raise DataError(
                f"the registry at {self.folder.path} has no model '{model_ref}'"
            )
        return matches[-1]

    def save(
        self,
        name: str,
        model: dict,
        card: dict,
        alias: str | None = None,
        family: str = "",
        variables: Iterable[str] = (),
    ) -> dict:
        """Save a model and its model card, and return its registry entry. Saving it as champion promotes it.

        Saving a model again keeps its version and replaces its entry. File names include the content hash, so
        an aliased model is never overwritten.
        """
        model_json = serialize_json(model)
        index = self._index()
        digest = hashlib.sha256(model_json.encode()).hexdigest()
        stem = f"{name}-{digest[:12]}"
        existing = [
            row
            for row in index["models"]
            if row["sha256"] == digest or row["file"] == f"{stem}.json"
        ]
        latest_version = max(
            (row["version"] for row in index["models"] if row["name"] == name),
            default=0,
        )
        entry = {
            "name": name,
            "version": existing[0]["version"] if existing else latest_version + 1,
            "version_modele": model.get("version_modele", stem),
            "family": family,
            "variables": sorted(variables),
            "file": f"{stem}.json",
            "card": f"{stem}.card.json",
            "profile": f"{stem}.profile.json",
            "sha256": digest,
        }
        self.folder.write_text(entry["file"], model_json)
        self.folder.write_json(entry["card"], entry | card)
        index["models"] = [
            *(row for row in index["models"] if row not in existing),
            entry,
        ]
        if alias and alias != CHAMPION:
            index["aliases"][alias] = digest
        self.folder.write_json(_INDEX_FILE, index)
        if alias == CHAMPION:
            self.promote(digest)
        return entry

    def load(self, model_ref: str) -> dict:
        """Load a model's JSON document, raising ``IntegrityError`` if the file is missing or was modified."""
        entry = self.entry(model_ref)
        model_json = (
            self.folder.read_text(entry["file"])
            if self.folder.exists(entry["file"])
            else ""
        )
        if hashlib.sha256(model_json.encode()).hexdigest() != entry["sha256"]:
            raise IntegrityError(
                f"{entry['file']} is gone or has changed since it was registered"
            )
        return json.loads(model_json)

    def promote(self, model_ref: str, *, declared_change: bool = False) -> None:
        """Promote a model to champion and alias the old champion as previous. No-op for the current champion.

        A change of variables or model family is rejected unless ``declared_change`` is set.
        """
        self._put_into_service(model_ref, "promotion", declared_change)

    def roll_back(self) -> None:
        """Swap the champion and the previous model, which must have the same family and variables."""
        self._put_into_service(PREVIOUS, "rollback", may_differ=False)

    def _put_into_service(self, model_ref: str, event: str, may_differ: bool) -> None:
        self.load(model_ref)
        index = self._index()
        target = self.entry(model_ref)
        aliases = index["aliases"]
        if aliases.get(CHAMPION) == target["sha256"]:
            return
        if CHAMPION in aliases:
            current = self.entry(CHAMPION)
            if not may_differ and (
                changed := [
                    key
                    for key in ("family", "variables")
                    if current[key] != target[key]
                ]
            ):
                raise ProtocolError(
                    f"this {event} would change the model's {' and '.join(changed)}"
                )
            aliases[PREVIOUS] = current["sha256"]
        aliases[CHAMPION] = target["sha256"]
        index["history"].append(
            {
                "date": date.today(),
                "event": event,
                "version_modele": target["version_modele"],
            }
        )
        self.folder.write_json(_INDEX_FILE, index)

    def _index(self) -> dict:
        return self.folder.read_json(
            _INDEX_FILE, {"models": [], "aliases": {}, "history": []}
        )
