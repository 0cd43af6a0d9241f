from stormlane.cli import main

main()
