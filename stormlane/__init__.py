"""Last-mile delivery analytics under rain, floods and traffic, built on PySpark.

* ``functions``: column expressions, one definition per business concept.
* ``operators``: domain-agnostic, skew-safe relational operators.
* ``sources``: schemas, readers, writers, warehouse tables and message topics.
* ``plans``: batch analyses, written as DataFrame transformations.
* ``models``: ETA, late-risk and impact models.
* ``jobs``: batch jobs that read inputs, run plans and write outputs, plus a resumable runner.
* ``streaming``: the streaming services.
* ``queries``: every analysis, job and service as a function of ``(spark, data_dir)``.
* ``llm``: optional operators that prepare text corpora for training; no other subpackage imports them.
* ``cli``: the command-line interface for ``python -m stormlane``.
"""

__version__ = "0.1.0"
