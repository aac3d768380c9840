-- Commit messages containing 'retry', ignoring letter case.
SELECT * FROM ({commit_messages}) WHERE contains(lower(replace(commit_message, 'İ', 'i')), 'retry')
