"""Table sharing between organisations, either under the owner's policy or unrestricted.

Policies are enforced while a query is being built, before any rows are read, and the result is an
ordinary Spark plan. This is not a security boundary: anyone with access to the session or the files
can bypass it. A trusted operator runs the jobs and distributes only their results.
"""
