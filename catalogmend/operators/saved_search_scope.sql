-- Documents of the workspace the saved search selects.
-- Parameters: {workspace_id}, {search_predicate}; {search_predicate} is the saved search's predicate in this dialect.
WITH scope AS (
  SELECT DISTINCT workspace_id, document_id FROM case_documents
  WHERE workspace_id = {workspace_id} AND ({search_predicate})
)
SELECT * FROM scope
