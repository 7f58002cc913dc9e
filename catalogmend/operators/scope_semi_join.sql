-- Catalog files of the workspace whose document is in the search's scope, one per file.
-- Parameters: {workspace_id}, {search_predicate}; {search_predicate} is the saved search's predicate in this dialect.
WITH scope AS (
  SELECT DISTINCT workspace_id, document_id FROM case_documents
  WHERE workspace_id = {workspace_id} AND ({search_predicate})
)
SELECT DISTINCT f.workspace_id, f.file_id, f.document_id, f.file_type, f.filename, f.location, f.file_size, f.created_on
FROM file_catalog f JOIN scope s ON s.workspace_id = f.workspace_id AND s.document_id = f.document_id
WHERE f.workspace_id = {workspace_id}
