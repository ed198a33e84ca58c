"""doclake: Spark jobs for a lake of archived, multilingual XML patent documents.

Layers:

* bronze  -- one row per archive member (``sources.archives`` and ``plans.bronze``)
* silver  -- parsed, language-qualified documents (``operators.documents``,
  ``operators.quality`` and ``plans.silver``)
* gold    -- word statistics, search export, training sets (``operators.words``,
  ``plans.export``, ``operators.topics``)

Every public function is ``DataFrame -> DataFrame`` or ``Column -> Column`` so that
Catalyst sees one declarative plan per job.  ``doclake.jobs`` wires them to the
stored tables.
"""

__all__ = ["jobs"]
