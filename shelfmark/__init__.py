"""shelfmark: a Spark catalogue builder and metadata reconciliation engine
for large media libraries.

Inputs are a file listing of the library, the log of tag reads of its audio
files, a waiver ledger, reviewer decisions and fetched album-lookup replies.
Outputs are the artist, album, track and error tables, audit findings, and
change plans (tag edits and file operations) that can be inspected or
applied to the catalogue without touching a media file.
"""

__version__ = "0.1.0"
