-- include: _base
-- include: _ladder_ctes
